"""Documents dealt to shards by a tree of regions, racks and shards.

At each level a document draws a number for every child and follows the smallest. The
draws depend on the document and the child alone, and a child's weight sets how often it
wins. So when weights change, documents only move into or out of the subtrees whose
weights have changed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.perfect_hash import mix

ROWS_A_BUCKET = 100_000


@dataclass
class Node:
    """A region, a rack or the whole tree if it has children, else a shard."""
    name: str
    weight: float = 1.0
    shard: int = -1
    children: list["Node"] = field(default_factory=list)

    def place(self, keys: np.ndarray) -> np.ndarray:
        """The shard of each 64-bit key."""
        if not self.children:
            return np.full(len(keys), self.shard, dtype=np.int32)
        best, chosen = np.full(len(keys), np.inf), np.zeros(len(keys), dtype=np.int64)
        for i, child in enumerate(self.children):
            seed = np.uint64(xxhash.xxh3_64_intdigest(child.name))
            even = (mix(keys ^ seed, 3).astype(np.float64) + 1) / 2.0**64
            draw = -np.log(even) / child.weight if child.weight > 0 else np.full(len(keys), np.inf)
            chosen[draw < best], best = i, np.minimum(draw, best)
        shards = np.zeros(len(keys), dtype=np.int32)
        for i in np.unique(chosen):
            shards[chosen == i] = self.children[i].place(keys[chosen == i])
        return shards


def even_tree(shards: int, in_rack: int = 4, racks: int = 3) -> Node:
    """Equal shards in racks of ``in_rack`` and regions of ``racks`` racks, filled in order.
    A node weighs as much as its shards. Where all regions are full, one more shard opens a
    new region, and then documents move only into that shard."""
    top = Node("")
    for shard in range(shards):
        if shard % (in_rack * racks) == 0:
            top.children.append(Node(f"region {len(top.children)}", 0))
        region = top.children[-1]
        if shard % in_rack == 0:
            region.children.append(Node(f"{region.name}, rack {len(region.children)}", 0))
        rack = region.children[-1]
        rack.children.append(Node(f"shard {shard}", 1.0, shard))
        region.weight += 1
        rack.weight += 1
    return top


def shard_of(key: Column, tree: Node) -> Column:
    """``int``: the shard of each key column's value; a null is a value like others."""
    @F.arrow_udf("int")
    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for keys in batches:
            yield pa.array(tree.place(keys.to_numpy(zero_copy_only=False).view(np.uint64)), pa.int32())

    return place(F.xxhash64(key))


def with_slots(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Adds ``slot``, which numbers the rows of each ``group`` from 0 without gaps. Rows are
    numbered in buckets of about 100,000, and each bucket starts where the one before ends,
    so a group of any size is spread over many tasks."""
    buckets = rows.count() // ROWS_A_BUCKET + 1
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = rows.groupBy(F.col(group).alias("_group"), F.col("_bucket").alias("_part")).count()
    before = F.sum("count").over(Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_group", "_part", F.coalesce(before, F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order))
    return rows.withColumn("_own", own).join(starts, (F.col(group) == F.col("_group")) & (F.col("_bucket") == F.col("_part"))).withColumn(
        "slot", F.col("_start") + F.col("_own") - 1).drop("_bucket", "_own", "_group", "_part", "_start")
