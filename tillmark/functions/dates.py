"""Date and timestamp helpers. All timestamps are `timestamp_ntz`, so the session time zone has no effect."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp strictly as `TIMESTAMP_FORMAT`, returning null for other formats and invalid dates or times."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal. `lit(timestamp)` would apply the system time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the whole seconds since 1970-01-01 00:00:00, without time zone conversion."""
    return (timestamp - timestamp_literal(datetime(1970, 1, 1))).cast("bigint")


def whole_days_between(start: Column, end: Column) -> Column:
    """Count the 24-hour periods from `start` to `end`, rounding down: 13 hours gives 0 and -1 hour gives -1."""
    elapsed = end - start
    truncated_days = F.extract(F.lit("DAY"), elapsed)
    return (
        truncated_days - (elapsed < F.make_dt_interval(truncated_days)).cast("int")
    ).cast("bigint")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(timestamp.cast("date"), "month")


def month_index(timestamp: Column) -> Column:
    """Return an index that increases by 1 with each calendar month."""
    return 12 * F.year(timestamp) + F.month(timestamp)
