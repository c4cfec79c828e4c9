"""DataFrame -> DataFrame operators over device events and property history."""
