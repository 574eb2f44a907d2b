"""64-bit hashes used for change detection and version keys.

All hashes are Spark's built-in ``xxhash64`` (XXH64, seed 42), evaluated in
the JVM inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "~"
NULL_TOKEN = "\\N"


def _escaped(column: str | Column) -> Column:
    text = (column if isinstance(column, Column) else F.col(column)).cast("string")
    escaped = F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit(SEPARATOR), F.lit("\\~"))
    return F.coalesce(escaped, F.lit(NULL_TOKEN))


def hash_text(columns: Sequence[str | Column]) -> Column:
    """The text that ``row_hash`` hashes: escaped values joined with '~'.

    Backslash becomes ``\\\\``, '~' becomes ``\\~`` and NULL becomes ``\\N``,
    so distinct value lists never produce the same text. Values are used as
    stored (no trimming or case folding); numbers are in decimal digits.
    """
    return F.concat_ws(SEPARATOR, *[_escaped(c) for c in columns])


def row_hash(columns: Sequence[str | Column]) -> Column:
    """Change-detection hash of tracked attributes, NULL- and separator-safe."""
    return F.xxhash64(hash_text(columns))


def legacy_row_hash(columns: Sequence[str | Column]) -> Column:
    """Hash of the values joined with '~', NULLs skipped and nothing escaped.

    Kept to audit stored hashes built this way: ``('John~10', NULL)`` and
    ``('John', 10)`` collide, and a value changing to NULL can go unseen.
    """
    texts = [(c if isinstance(c, Column) else F.col(c)).cast("string") for c in columns]
    return F.xxhash64(F.concat_ws(SEPARATOR, *texts))


def version_key(*columns: str | Column) -> Column:
    """Surrogate key of a version from typed values (key, then version start).

    Each value is hashed in its binary form (a BIGINT as 8 bytes, a
    TIMESTAMP as microseconds), the result seeding the next value's hash;
    NULLs are skipped. Widening a key before hashing changes the key.
    """
    return F.xxhash64(*[c if isinstance(c, Column) else F.col(c) for c in columns])
