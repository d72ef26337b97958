"""Running Python over the rows of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most text, in bytes, that one batch handed to Python holds.
BATCH_BYTES = 4 << 20


def whole_text(column: str = "text") -> Column:
    """The text of a document, with null as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def map_batches(frame: DataFrame, work: Callable[[pa.RecordBatch], dict],
                schema: str) -> DataFrame:
    """Apply ``work`` to each batch of rows; it returns columns by name.

    Batches are cut so that their variable-length columns stay near
    ``BATCH_BYTES``, however long single texts are.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in cut(batch):
                columns = work(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[f.name], type=f.type) for f in arrow_schema],
                    schema=arrow_schema)

    return frame.mapInArrow(run, schema)


def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch of about ``BATCH_BYTES`` each, one row at least."""
    rows = batch.num_rows
    if rows == 0:
        return
    step = max(1, rows * BATCH_BYTES // max(batch.nbytes, 1))
    for start in range(0, rows, step):
        yield batch.slice(start, step)
