"""Digests of texts that lie in many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def ordered_digests(rows: DataFrame, key: str, order: Sequence[str], texts: Sequence[str]) -> DataFrame:
    """SHA-256 and length of what the ``texts`` columns of all rows of a key say, in ``order``.

    Returns ``key`` and, for each of ``texts``, ``<name>_sha256`` (hex digits) and
    ``<name>_chars`` (code points). A null text says nothing; a null key is a key of its
    own. SHA-256 can only be taken from front to back, so a key's rows pass through one
    task, but one at a time: memory doesn't grow with their number.
    """
    kind = dict(rows.dtypes)[key]
    schema = ", ".join([f"`{key}` {kind}", *[f"{name}_sha256 string, {name}_chars long" for name in texts]])
    sorted_rows = rows.select(key, *order, *texts).repartition(key).sortWithinPartitions(key, *order)
    return sorted_rows.select(key, *texts).mapInArrow(lambda batches: _digests(batches, key, texts), schema)


def _digests(batches: Iterator[pa.RecordBatch], key: str, texts: Sequence[str]) -> Iterator[pa.RecordBatch]:
    names = [key, *[f"{name}_{part}" for name in texts for part in ("sha256", "chars")]]
    current, hashes, sizes = None, [], []
    for batch in batches:
        types = [batch.schema.field(key).type, *[pa.string(), pa.int64()] * len(texts)]
        done = []
        for own, *said in zip(*[batch[name].to_pylist() for name in (key, *texts)], strict=True):
            if not hashes or own != current:
                if hashes:
                    done.append(_row(current, hashes, sizes))
                current, hashes, sizes = own, [hashlib.sha256() for _ in texts], [0] * len(texts)
            for place, text in enumerate(said):
                if text:
                    hashes[place].update(text.encode())
                    sizes[place] += len(text)
        yield _batch(done, names, types)
    if hashes:
        yield _batch([_row(current, hashes, sizes)], names, types)


def _row(key, hashes: list, sizes: list[int]) -> list:
    return [key, *[value for one, size in zip(hashes, sizes, strict=True) for value in (one.hexdigest(), size)]]


def _batch(rows: list[list], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types, strict=True)], names)
