"""Timezone-naive date and timestamp functions, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName, as_column

DateTimeLike = datetime | date | str

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

GRAINS = ("month", "year")

# Only YYYY-MM-DD and YYYY-MM-DD HH:MM:SS are accepted. A cast alone would also allow
# padding, zone offsets and partial values. Year 0000 is rejected.
DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_timestamp(text: ColumnOrName, pattern: str | None = None) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` or a Spark datetime ``pattern``; invalid values become null."""
    text = as_column(text)
    if pattern is None:
        return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    # Use try_to_timestamp only for validation: it would shift timestamps that fall in a DST gap.
    is_parseable = F.try_to_timestamp(text, F.lit(pattern)).isNotNull()
    return F.when(is_parseable, F.to_timestamp_ntz(text, F.lit(pattern)))


def parse_date(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DD``; invalid values become null."""
    text = as_column(text)
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def as_datetime(value: DateTimeLike) -> datetime:
    """Convert a naive datetime, a date (at midnight) or an ISO string to a naive datetime."""
    parsed = datetime.fromisoformat(str(value))
    if parsed.tzinfo is not None:
        raise ValueError(f"Shop times have no zone, but got {value}.")
    return parsed


def timestamp_literal(value: DateTimeLike) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit(datetime)`` would be tied to a time zone."""
    return F.lit(as_datetime(value).isoformat(" ")).cast("timestamp_ntz")


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(day_of(timestamp), "month")


def period_column_name(time_column: str, grain: str) -> str:
    """Return the name of the partition column holding the period start date for ``grain``."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}.")
    return f"{time_column}_{grain}_start"


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def month_number(timestamp: ColumnOrName) -> Column:
    """Return a month index that is consecutive across year boundaries."""
    day = day_of(timestamp)
    return F.year(day) * 12 + F.month(day) - 1


def month_from_number(month_index: ColumnOrName) -> Column:
    """Convert a ``month_number`` index to the first day of that month."""
    month_index = as_column(month_index)
    return F.make_date(
        F.floor(month_index / 12).cast("int"), month_index % 12 + 1, F.lit(1)
    )


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return whole seconds since 1970-01-01 00:00:00, without time zone conversion."""
    return (as_column(timestamp) - timestamp_literal("1970-01-01")).cast("bigint")


def time_bucket(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the ``bucket_seconds``-wide bucket that contains the timestamp."""
    return F.floor(epoch_seconds(timestamp) / bucket_seconds)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return microseconds from ``start`` to ``end``; negative when ``end`` is earlier."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")
