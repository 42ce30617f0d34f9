"""Column expressions shared by every job: line format, times, report text."""

from encore.functions.lines import (
    FIELD_COUNT,
    TAB,
    UNKNOWN,
    format_play_time,
    millis_between,
    parse_play_time,
    render_playlist,
    split_fields,
    tab_joined,
    utc_date,
)

__all__ = [
    "FIELD_COUNT",
    "TAB",
    "UNKNOWN",
    "format_play_time",
    "millis_between",
    "parse_play_time",
    "render_playlist",
    "split_fields",
    "tab_joined",
    "utc_date",
]
