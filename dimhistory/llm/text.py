"""Run a function over the texts of a DataFrame in memory-bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``max_bytes`` at most.

    A single longer value forms a slice of its own.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    ends = np.cumsum(np.asarray(sizes, dtype=np.int64))
    start = 0
    while start < batch.num_rows:
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(docs: DataFrame, text: str, results: str,
              prepare: Callable[[], Callable[[list], Sequence[Sequence]]],
              keep: Sequence[str] | None = None, binary: bool = False) -> DataFrame:
    """Add result columns computed from each row's text, without a shuffle.

    ``prepare`` runs once per task and returns a function from a list of texts
    (str, or UTF-8 bytes with ``binary``; None for NULL) to one sequence per
    column of the ``results`` schema. ``keep`` names the input columns to
    return, all by default. An input column named like a result is replaced.
    """
    added = StructType.fromDDL(results)
    names = {f.name.lower() for f in added}
    kept = [f for f in docs.schema if f.name.lower() not in names and (keep is None or f.name in keep)]
    schema = StructType([*kept, *added])
    columns = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(schema)
        types = [target.field(len(columns) + i).type for i in range(len(added))]
        work = prepare()
        for batch in batches:
            for part in slices(batch, text):
                values = part.column(text)
                values = (values.cast(pa.binary()) if binary else values).to_pylist()
                new = [pa.array(v, type=t) for v, t in zip(work(values), types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(c) for c in columns] + new,
                                                 names=[*columns, *added.names])

    return docs.select(*dict.fromkeys([*columns, text])).mapInArrow(run, schema)
