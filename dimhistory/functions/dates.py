"""Days and midnights in UTC, whatever the session's time zone is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

_DAY = 86_400_000_000  # microseconds


def utc_date(instant: Column | str) -> Column:
    """UTC day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(_DAY)).cast("int"))


def day_column(df: DataFrame, column: str) -> Column:
    """Day of a timestamp column of ``df``: in UTC, or as written where it has no time zone."""
    if isinstance(df.schema[column].dataType, TimestampNTZType):
        return F.to_date(column)
    return utc_date(column)


def utc_midnight(day: Column | str) -> Column:
    """The instant at which a day begins in UTC."""
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * F.lit(_DAY))
