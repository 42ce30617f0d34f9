"""Column expressions for the tab-separated play-log line format.

A line holds one play as six tab-separated fields::

    user_id <TAB> played_at <TAB> artist_id <TAB> artist_name <TAB> track_id <TAB> track_name

There is no header handling, quoting, escaping or trimming.  Trailing tab
characters are dropped before splitting, so an empty title at the end of a
line leaves five fields and makes the line invalid, while extra trailing tabs
after a title are harmless.  Everything here is a built-in Spark expression,
so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separator of the log format.
TAB = "\t"

# Number of fields a well-formed line has.
FIELD_COUNT = 6

# Title and artist given to every play whose line is malformed.
UNKNOWN = "Unknown"

# Exact text shape a play time must have before it is parsed.  ``\z`` anchors
# at the very end of the text, so a trailing carriage return is rejected
# (``$`` would also match before a final line terminator).
TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"

# Parse pattern; ``X`` reads the trailing 'Z' as a zero UTC offset, which makes
# the result independent of the session time zone.
_PARSE_PATTERN = "yyyy-MM-dd'T'HH:mm:ssX"

MILLIS_PER_DAY = 86_400_000


def split_fields(value: Column | str) -> Column:
    """Split a line into its fields after dropping trailing tab characters.

    Interior empty fields are kept.  An empty or tabs-only line gives a list
    holding one empty string.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.split(F.rtrim(value, F.lit(TAB)), TAB, -1)


def parse_play_time(text: Column | str) -> Column:
    """Read ``yyyy-MM-ddTHH:mm:ssZ`` strictly as a UTC instant.

    Anything that is not exactly that shape, or that names an impossible date
    or time (30 February, hour 24), gives null rather than an error.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(TIME_SHAPE), F.try_to_timestamp(text, F.lit(_PARSE_PATTERN)))


def format_play_time(ts: Column | str) -> Column:
    """Render an instant as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC, whatever the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    # Seconds since 1970 added to a time without a zone: no clock change can move it.
    since_1970 = F.make_dt_interval(secs=F.unix_seconds(ts).cast("decimal(18,6)"))
    text = (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since_1970).cast("string")
    return F.concat(F.replace(text, F.lit(" "), F.lit("T")), F.lit("Z"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_millis(ts) / MILLIS_PER_DAY).cast("int"))


def millis_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole milliseconds from ``earlier`` to ``later``."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.unix_millis(later) - F.unix_millis(earlier)


def render_playlist(titles: Column | str) -> Column:
    """Render a playlist as ``List(a, b, c)``; titles are not escaped."""
    titles = F.col(titles) if isinstance(titles, str) else titles
    return F.concat(F.lit("List("), F.array_join(titles, ", "), F.lit(")"))


def tab_joined(*parts: Column | str) -> Column:
    """Join report fields with tabs."""
    return F.concat_ws(TAB, *[F.col(p) if isinstance(p, str) else p for p in parts])
