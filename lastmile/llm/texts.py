"""Run a vectorised function over whole texts inside Spark tasks, next to columns that pass through unchanged."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PART_BYTES = 1 << 22


def batch_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``PART_BYTES`` of text (or list entries) each, or a single longer text."""
    first = batch.column(0)
    measure = pc.list_value_length if pa.types.is_list(first.type) else pc.binary_length
    lengths = pc.fill_null(measure(first), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // PART_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    text: Column,
    keep: Sequence[str | Column],
    added: str,
    compute: Callable[..., Sequence[Sequence]],
    beside: Sequence[Column] = (),
) -> DataFrame:
    """The columns ``keep``, then the columns that ``compute`` makes of the texts.

    ``added`` names and types the new columns in DDL.  ``compute`` takes some
    texts, and the values of each column in ``beside``, and returns one sequence
    or Arrow array per new column, with a value for each text.  It gets a few
    megabytes of text at a time, however many rows Spark sends together.
    """
    chosen = df.select(text, *beside, *keep)
    new, given = StructType.fromDDL(added), 1 + len(beside)
    kept = StructType(chosen.schema.fields[given:])
    schema = StructType(kept.fields + new.fields)
    arrow = to_arrow_schema(schema)
    types = [arrow.field(i).type for i in range(len(kept), len(schema))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in batch_parts(whole)):
            made = compute(*[column.to_pylist() for column in batch.columns[:given]])
            columns = [v if isinstance(v, pa.Array) else pa.array(v, kind) for v, kind in zip(made, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[given:], *columns], names=schema.names)

    return chosen.mapInArrow(run, schema)


def text_key(text: Column) -> Column:
    """A 64-bit key that finds a text again, whatever its row's id is worth."""
    return F.xxhash64(text)
