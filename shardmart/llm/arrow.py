"""Running Python over Arrow batches, and over groups of a sorted partition."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 4 << 20


def utf8(column: str) -> Column:
    """A text column as its UTF-8 bytes; NULL becomes the empty text."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def map_rows(df: DataFrame, fn: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch; it returns the output columns by name.

    Batches are cut further so that one holds about ``BATCH_BYTES``, however
    long its texts are.
    """
    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = max(1, min(batch.num_rows, -(-batch.nbytes // BATCH_BYTES)))
            step = max(1, -(-batch.num_rows // parts))
            for start in range(0, batch.num_rows, step):
                columns = fn(batch.slice(start, step))
                yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in out], schema=out)

    return df.mapInArrow(run, schema)


def map_groups(df: DataFrame, keys: list[str], fn: Callable[[pa.Table], dict | None], schema: str) -> DataFrame:
    """Apply ``fn`` to all rows that share ``keys``, for groups of bounded size.

    Rows are dealt by key and sorted, and each task walks its partition once,
    which costs far less per group than a grouped pandas function.  ``fn``
    returns output columns by name, or None for no rows.
    """
    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def finish(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(rows)
            if table.num_rows > 1 and (columns := fn(table)):
                yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in out], schema=out)

        for batch in batches:
            if not batch.num_rows:
                continue
            change = np.zeros(batch.num_rows - 1, dtype=bool)
            for key in keys:
                values = batch.column(key).to_numpy(zero_copy_only=False)
                change |= values[1:] != values[:-1]
            bounds = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
            if held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in keys):
                yield from finish(held)
                held = []
            for start, end in zip(bounds[:-2], bounds[1:-1], strict=True):
                if held or end - start > 1:
                    yield from finish([*held, batch.slice(start, end - start)])
                held = []
            held.append(batch.slice(bounds[-2]))
        if held:
            yield from finish(held)

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)
