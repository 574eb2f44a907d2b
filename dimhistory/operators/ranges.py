"""Match values with the ranges that hold them, by equal keys instead of comparing every pair.

Numbers are cut into blocks of 1, 2, 4, 8 ... Every range is the union of at most two
blocks of each size, none overlapping, and a value lies in one block of each size. So a
value meets each range that holds it exactly once in a join on the block, and no other
range. Ranges of any length mix freely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, TimestampType


def number_of(df: DataFrame, column: str) -> tuple[Column, int]:
    """A date, timestamp or whole number as BIGINT, and the size (power of two) of the largest block it needs."""
    kind = df.schema[column].dataType
    if isinstance(kind, DateType):
        return F.unix_date(column).cast("bigint"), 22
    if isinstance(kind, TimestampType):
        return F.unix_micros(column), 58
    if isinstance(kind, IntegralType):
        return F.col(column).cast("bigint"), 62
    raise TypeError(f"{column}: ranges need dates, timestamps or whole numbers, not {kind.simpleString()}")


def _halved(value: Column, times: Column | int) -> Column:
    return F.call_function("shiftright", value, times if isinstance(times, Column) else F.lit(times))


def range_blocks(start: Column, end: Column, largest: int) -> Column:
    """Blocks (size, number) of the range from ``start`` to before ``end``; a NULL end is open, a NULL start gives none."""
    end = F.coalesce(end, F.lit((1 << largest) if largest < 62 else (1 << 63) - 1))

    def of_size(size: Column) -> Column:
        first, last = -_halved(-start, size), _halved(end, size)
        whole = first < last

        def block(number: Column, at_edge: Column) -> Column:
            return F.when(whole & (at_edge.bitwiseAND(F.lit(1)) == 1), F.struct(size.alias("size"), number.alias("number")))

        return F.array(block(first, first), block(last - 1, last))

    return F.filter(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(largest)), of_size)), lambda b: b.isNotNull())


def value_blocks(value: Column, sizes: Sequence[int]) -> Column:
    """The block of each size that holds ``value``."""
    return F.array(*[F.struct(F.lit(s).alias("size"), _halved(value, s).alias("number")) for s in sizes])
