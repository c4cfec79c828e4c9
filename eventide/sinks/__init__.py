"""Writers: JSON Lines logs, quarantines, the device-log table, partitioned tables."""
