"""Null-safe comparisons of tracked attributes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def same_values(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when every pair is equal, treating two NULLs as equal (``<=>``)."""
    pairs = [a.eqNullSafe(b) for a, b in zip(left, right, strict=True)]
    return reduce(lambda x, y: x & y, pairs, F.lit(True))
