"""Vectors as whole numbers, and sums over all of them that are exact.

Whole numbers add up to the same total in any order, so a sum doesn't depend on how Spark
deals the rows to tasks or on a task that runs again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.arrow import list_array

LARGEST = 1 << 24  # of a whole number, so that sums of products fit into 64 bits


def common_length(vectors: DataFrame, column: str) -> int:
    """The number of entries that most vectors have, the larger one of two as frequent; 0 for
    an empty table."""
    lengths = vectors.where(F.col(column).isNotNull()).groupBy(F.size(column).alias("size")).count()
    row = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    return row["size"] if row else 0


def whole_vectors(vectors: DataFrame, key: str, column: str, scale: int, size: int) -> DataFrame:
    """``key, x``: each vector's entries c as floor(scale * c). Vectors that are null, have
    another length than ``size`` or hold an entry that is null, infinite or not a number are
    left out. A product beyond ``LARGEST`` is an error."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch[column]
            fits = pc.fill_null(pc.equal(pc.list_value_length(lists), size), False)
            keys, lists = batch[key].filter(fits), lists.filter(fits)
            entries = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(lists), size)
            real = np.isfinite(entries).all(axis=1)
            whole = np.floor(entries[real] * scale)
            if len(whole) and size and np.abs(whole).max() > LARGEST:
                raise ValueError(f"an entry times {scale} is beyond {LARGEST}")
            yield pa.RecordBatch.from_arrays([
                keys.filter(pa.array(real)), list_array(np.full(len(whole), size), pa.array(whole.astype(np.int32).ravel()))], ["key", "x"])

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.select(key, column).mapInArrow(convert, f"key {kind}, x array<int>").withColumnRenamed("key", key)


def matrix(lists: pa.Array, size: int) -> np.ndarray:
    """The rows of a column of equally long lists."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), size)


def total(rows: DataFrame, cells: int, add: Callable[[pa.RecordBatch], np.ndarray], kind: type = np.int64) -> list:
    """The sum of the arrays of ``cells`` numbers that ``add`` makes of each batch of ``rows``.
    Every task sends one array, and Spark adds them up cell by cell; whole numbers may grow
    beyond 64 bits there."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(cells, kind)
        for batch in batches:
            sums += add(batch)
        held = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(sums[held])], ["cell", "value"])

    name, wide = ("long", "decimal(38,0)") if kind is np.int64 else ("double", "double")
    sums = rows.mapInArrow(partial, f"cell long, value {name}").groupBy("cell").agg(F.sum(F.col("value").cast(wide)).alias("value"))
    found = [0] * cells
    for row in sums.collect():
        found[row["cell"]] = int(row["value"]) if kind is np.int64 else row["value"]
    return found
