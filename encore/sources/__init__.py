"""Sources and sinks: Parquet play tables, plain-text export files, text reports."""

from encore.sources.reports import write_text_report
from encore.sources.tables import (
    LISTENS_SCHEMA,
    PLAY_FEED_SCHEMA,
    PLAY_LOG_SCHEMA,
    feed_source_pattern,
    read_listens,
    read_play_feed,
    read_play_log,
    read_table,
    table_path,
)
from encore.sources.text_log import read_log_lines, write_log_files

__all__ = [
    "LISTENS_SCHEMA",
    "PLAY_FEED_SCHEMA",
    "PLAY_LOG_SCHEMA",
    "feed_source_pattern",
    "read_listens",
    "read_log_lines",
    "read_play_feed",
    "read_play_log",
    "read_table",
    "table_path",
    "write_log_files",
    "write_text_report",
]
