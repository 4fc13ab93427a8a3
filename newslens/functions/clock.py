"""UTC timestamp helpers. All are epoch-based and independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from newslens.functions.columns import ColumnOrName, as_column

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Supported timestamp formats: compact (20260330T101500Z) and ISO 8601 with Z or an offset.
_COMPACT_TIMESTAMP_PATTERN = r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)Z\z"
_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format `duration` as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def _floored_micros(timestamp: ColumnOrName, period: timedelta) -> Column:
    epoch_micros = F.unix_micros(timestamp)
    return epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(period)))


def floor_to_period(timestamp: ColumnOrName, period: timedelta) -> Column:
    """Truncate `timestamp` to the start of its UTC minute, hour or other `period`."""
    return F.timestamp_micros(_floored_micros(timestamp, period))


def to_period_index(timestamp: ColumnOrName, period: timedelta) -> Column:
    """Return the number of whole periods between the epoch and `timestamp`."""
    return F.call_function(
        "div", _floored_micros(timestamp, period), F.lit(to_micros(period))
    )


def from_period_index(index: ColumnOrName, period: timedelta) -> Column:
    """Return the start timestamp of the period at `index`; the inverse of `to_period_index`."""
    return F.timestamp_micros(as_column(index) * to_micros(period))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of `timestamp`."""
    return F.date_from_unix_date(to_period_index(timestamp, DAY).cast("int"))


def shift_timestamp(timestamp: ColumnOrName, offset: timedelta) -> Column:
    """Shift `timestamp` by a fixed duration; adding an interval would be affected by DST."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional seconds from `start` to `end`."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a compact or ISO 8601 timestamp; return null for other formats and invalid dates."""
    text = as_column(text)
    from_compact = F.regexp_replace(
        text, _COMPACT_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6Z"
    )
    with_seconds = F.regexp_replace(text, r"(T\d\d:\d\d)(?=[Z+-])", "$1:00")
    normalized = F.when(text.rlike(_COMPACT_TIMESTAMP_PATTERN), from_compact).when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), with_seconds
    )
    return normalized.try_cast("timestamp")


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format `timestamp` as ISO 8601 in UTC, e.g. 2026-01-02T03:04:05.000000+00:00."""
    formatted = F.format_string(
        "%sT%02d:%02d:%02d.%06d+00:00",
        utc_date(timestamp).cast("string"),
        F.pmod(to_period_index(timestamp, HOUR), 24),
        F.pmod(to_period_index(timestamp, MINUTE), 60),
        F.pmod(to_period_index(timestamp, timedelta(seconds=1)), 60),
        F.pmod(F.unix_micros(timestamp), 1_000_000),
    )
    return F.when(as_column(timestamp).isNotNull(), formatted)


def format_hour(timestamp: ColumnOrName) -> Column:
    """Format the UTC hour of `timestamp`, e.g. 2026-01-02 03:00."""
    hour = F.pmod(to_period_index(timestamp, HOUR), 24)
    return F.format_string("%s %02d:00", utc_date(timestamp).cast("string"), hour)
