"""Fixed schemas of the stored tables and of the normalized event table.

Schemas are DDL strings.  Tables are always read with a declared schema, never an inferred one, so a
batch read and a streaming read of the same files agree.
"""

from __future__ import annotations

RAW_EVENTS = (
    "seq BIGINT, received_at TIMESTAMP, feed STRING, payload STRING"
)
PROPERTY_HISTORY = (
    "seq BIGINT, event_time TIMESTAMP, node_address STRING, property_id STRING, uom INT, "
    "precision INT, scaled_value BIGINT, float_value DOUBLE, formatted_value STRING, "
    "associated_text STRING"
)
PROPERTY_DEFINITIONS = (
    "node_address STRING, property_id STRING, property_name STRING, event_time TIMESTAMP, "
    "seq BIGINT"
)
DEVICE_LOGS = (
    "id BIGINT, timestamp STRING, node_id STRING, value DOUBLE, uom INT"
)
LOG_LINES = ("line_id BIGINT, log STRING, line STRING")
HISTORY_RESPONSES = (
    "response_id BIGINT, requested_at TIMESTAMP, body STRING"
)
TRACKED_SERIES = (
    "node_address STRING, control STRING, added_at TIMESTAMP"
)
TAXONOMY = (
    "control STRING, action STRING, category STRING, meaning STRING"
)

TABLES = {
    "raw_events": RAW_EVENTS,
    "property_history": PROPERTY_HISTORY,
    "property_definitions": PROPERTY_DEFINITIONS,
    "device_logs": DEVICE_LOGS,
    "log_lines": LOG_LINES,
    "history_responses": HISTORY_RESPONSES,
    "tracked_series": TRACKED_SERIES,
    "taxonomy": TAXONOMY,
}

# Columns of a normalized device event after the handler rules.
EVENT_COLUMNS = (
    "seq",
    "received_at",
    "source",
    "node_id",
    "control",
    "action",
    "value",
    "fmt_name",
    "fmt_act",
    "event_time_ms",
)
HISTORY_COLUMNS = tuple(part.split()[0] for part in PROPERTY_HISTORY.split(", "))
CALLBACK_RECORD = (
    "source STRING, node_id STRING, control STRING, value STRING, name STRING, "
    "action STRING, event_time_ms BIGINT"
)
INCIDENTS = (
    "seq BIGINT, node_id STRING, started_at TIMESTAMP, ended_at TIMESTAMP, alerts BIGINT, peak_value DOUBLE"
)
