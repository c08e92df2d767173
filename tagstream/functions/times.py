"""Parse, align and format timestamps in UTC, regardless of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagstream.functions.columns import ColumnOrName, as_column, int_div

MICROS_PER_SECOND = 1_000_000
TICK_SECONDS = 5

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_ISO_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?\z"
)
_WHOLE_SECONDS_LENGTH = len("yyyy-MM-dd HH:mm:ss")
_FRACTIONAL_SECONDS_LENGTH = len("yyyy-MM-dd HH:mm:ss.SSSSSS")


def epoch_micros(moment: datetime) -> int:
    """Return microseconds since the Unix epoch, treating naive datetimes as UTC."""
    aware_dt = moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)
    return (aware_dt - _EPOCH) // timedelta(microseconds=1)


def instant(moment: datetime) -> Column:
    """Build a timestamp literal independent of the system and session time zones."""
    return F.timestamp_micros(F.lit(epoch_micros(moment)))


def parse_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.f]`` (1 to 6 fractional digits), returning null if invalid."""
    text = as_column(text)
    return F.when(
        text.rlike(_ISO_TIME_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def parse_day(text: ColumnOrName) -> Column:
    """Return the date of a timestamp string accepted by :func:`parse_time`, otherwise null."""
    text = as_column(text)
    return F.when(
        text.rlike(_ISO_TIME_PATTERN), F.substring_index(text, "T", 1).try_cast("date")
    )


def align_tick(time: ColumnOrName, seconds: int = TICK_SECONDS) -> Column:
    """Round ``time`` down to a multiple of ``seconds``."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def next_tick(time: ColumnOrName, seconds: int = TICK_SECONDS) -> Column:
    """Return the next report time: the first multiple of ``seconds`` strictly after ``time``."""
    return plus_seconds(align_tick(time, seconds), seconds)


def plus_seconds(time: ColumnOrName, seconds: int) -> Column:
    """Add a number of elapsed seconds to ``time``."""
    return F.timestamp_micros(F.unix_micros(time) + seconds * MICROS_PER_SECOND)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def _format_utc(time: ColumnOrName) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss`` plus fractional seconds without trailing zeros."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(time), epoch).cast("string")


def iso_label(time: ColumnOrName) -> Column:
    """Format as ISO 8601 without a time zone, with six fractional digits unless all are zero."""
    width = F.when(
        F.unix_micros(time) % MICROS_PER_SECOND == 0, _WHOLE_SECONDS_LENGTH
    ).otherwise(_FRACTIONAL_SECONDS_LENGTH)
    return F.rpad(F.replace(_format_utc(time), F.lit(" "), F.lit("T")), width, "0")


def report_label(time: ColumnOrName) -> Column:
    """Format a report timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return _format_utc(align_tick(time, 1))


def epoch_label(time: ColumnOrName) -> Column:
    """Format as epoch seconds with minimal decimals (at least one), e.g. ``1706745601.25``."""
    micros = F.unix_micros(time)
    fraction = F.lpad((F.abs(micros) % MICROS_PER_SECOND).cast("string"), 6, "0")
    return F.concat(
        F.when(micros < 0, "-").otherwise(""),
        int_div(F.abs(micros), MICROS_PER_SECOND).cast("string"),
        F.lit("."),
        F.when(micros % MICROS_PER_SECOND == 0, "0").otherwise(
            F.rtrim(fraction, F.lit("0"))
        ),
    )
