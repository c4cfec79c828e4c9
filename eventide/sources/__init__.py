"""Readers: stored tables, landed raw messages, JSON Lines logs, saved history responses."""

from eventide.sources.tables import read_raw_events, read_table, table_path

__all__ = ["read_raw_events", "read_table", "table_path"]
