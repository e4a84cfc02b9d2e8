"""Near copies among documents, found with min-max hashing and confirmed on whole sets.

Each hash function puts a document's shingles in another order, and both ends of that order
are kept: two sets agree on the first shingle as often as on the last one, which is the share
of shingles they have in common. So 64 hash functions give 128 comparisons. Four values make a
band, and documents that agree on a band are candidates.

A large group of near copies is never compared pair by pair. All candidates of a band are
compared with one of them first, which settles most groups. Only bands whose documents are
still apart are looked at again, and there each document meets those outside the largest class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.arrow import chunks, list_array
from loanlens.llm.components import components
from loanlens.llm.perfect_hash import mix
from loanlens.llm.similarity import set_id
from loanlens.llm.words import shingle_sets
from loanlens.session import cut_lineage

FUNCTIONS, VALUES_A_BAND = 64, 4
BANDS = 2 * FUNCTIONS // VALUES_A_BAND
# Each function orders 32-bit shingles by ``factor * shingle + shift``; factors are odd, so no two shingles tie.
FACTORS, SHIFTS = (mix(np.arange(FUNCTIONS, dtype=np.uint64), seed).astype(np.uint32) for seed in (11, 12))
FACTORS |= np.uint32(1)
SHINGLES_AT_ONCE = 1 << 14
SHINGLES_A_TASK = 1 << 18


def bands(sets: list[np.ndarray]) -> np.ndarray:
    """``BANDS`` numbers for each set. Sets that share the fraction J of their shingles agree
    on at least one of them with a chance of about 1 - (1 - J^4)^32: at 0.85, all but one pair
    in ten billion do."""
    ends = np.zeros((len(sets), 2, FUNCTIONS), np.uint32)
    ends[:, 0] = np.iinfo(np.uint32).max
    for (low, high), shingles in zip(ends, sets):
        for start in range(0, len(shingles), SHINGLES_AT_ONCE):
            part = (shingles[start:start + SHINGLES_AT_ONCE] >> np.uint64(32)).astype(np.uint32)
            values = part[None, :] * FACTORS[:, None] + SHIFTS[:, None]
            np.minimum(low, values.min(axis=1), out=low)
            np.maximum(high, values.max(axis=1), out=high)
    values = ends.reshape(len(sets), BANDS, VALUES_A_BAND).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sets), BANDS))
    for k in range(VALUES_A_BAND):
        keys = mix(keys ^ values[:, :, k], k)
    return keys.view(np.int64)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, set_id, n_shingles, bands`` of every document; equal sets have one set_id."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, start = batch["doc_id"], 0
            for part in chunks(batch["text"]):
                sets = shingle_sets(part, size)
                yield pa.RecordBatch.from_arrays([
                    ids.slice(start, len(part)), pa.array([set_id(x) for x in sets], pa.int64()),
                    pa.array([len(x) for x in sets], pa.int64()),
                    list_array(np.full(len(sets), BANDS), pa.array(bands(sets).ravel())),
                ], ["doc_id", "set_id", "n_shingles", "bands"])
                start += len(part)

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, set_id long, n_shingles long, bands array<long>")


def confirmed_links(members: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``a, b``: links within groups that connect all their classes. ``members`` has one row
    for each ``group`` and set (``node``, with a ``doc_id`` that has it and its size ``n``), the
    ``label`` of what is known to be connected, and ``probe``: every set of a group is compared
    with its probes.

    A large group is dealt to many tasks: each holds a part of the sets and a part of the
    probes, so all of them meet once and no task holds more than it can keep."""
    rows = members.withColumn("weight", F.when(F.col("probe"), F.col("n")).otherwise(0))
    parts = rows.groupBy("group").agg(
        F.ceil(F.sum("n") / SHINGLES_A_TASK).cast("int").alias("parts"),
        F.ceil(F.sum("weight") / SHINGLES_A_TASK).cast("int").alias("probe_parts"))
    total = rows.agg(F.sum("n")).first()[0] or 0
    own = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    placed = rows.join(parts, "group").where("probe_parts > 0")
    columns = ["group", "node", "doc_id", "label"]
    placed = placed.select(*columns, F.lit(False).alias("probe"), "parts", "probe_parts", own("parts").alias("part"), every("probe_parts").alias("probe_part")).union(
        placed.where("probe").select(*columns, "probe", "parts", "probe_parts", every("parts").alias("part"), own("probe_parts").alias("probe_part")))
    # Groups that fit into a task share one with others.
    alone = (F.col("parts") > 1) | (F.col("probe_parts") > 1)
    task = F.when(alone, F.xxhash64("group", "part", "probe_part")).otherwise(F.pmod(F.xxhash64("group"), F.lit(total // SHINGLES_A_TASK + 1)))
    placed = placed.select(*columns, "probe", task.alias("task"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("group", "ascending"), ("probe", "ascending"), ("node", "ascending")])
        sets = [x for part in chunks(table["text"].combine_chunks()) for x in shingle_sets(part, size)]
        group, node, label = (table[c].to_numpy() for c in ("group", "node", "label"))
        probe = table["probe"].to_numpy()
        # A doc_id may stand for several texts; only the text that the set was made of counts.
        real = np.array([set_id(x) for x in sets], np.int64) == node
        label, count = label.copy(), np.array([len(x) for x in sets])
        # Shingles get the numbers 0, 1, ... so that a set can be marked and looked up at once.
        number = np.unique(np.concatenate(sets), return_inverse=True)[1]
        number = np.split(number, np.cumsum(count)[:-1])
        marked, found = np.zeros(sum(map(len, number)), bool), []
        for start, end in zip(*_runs(group)):
            probes = start + np.flatnonzero(probe[start:end] & real[start:end])
            if not len(probes):
                continue
            listed, first = np.concatenate([number[j] for j in probes]), np.cumsum(count[probes]) - count[probes]
            for i in start + np.flatnonzero(~probe[start:end] & real[start:end]):
                marked[number[i]] = True
                common = np.add.reduceat(marked[listed], first, dtype=np.int64)
                marked[number[i]] = False
                linked = 100 * common >= percent * (count[i] + count[probes] - common)
                for j in probes[linked & (label[probes] != label[i])]:
                    if label[i] != label[j]:
                        found.append((node[i], node[j]))
                        here = label[start:end]
                        here[here == label[j]] = label[i]
        return pa.table({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())})

    return placed.join(docs.select("doc_id", "text"), "doc_id").groupBy("task").applyInArrow(compare, "a long, b long")


def _runs(values: np.ndarray) -> tuple[list[int], list[int]]:
    """Where runs of equal numbers start and end."""
    cuts = (np.flatnonzero(np.diff(values)) + 1).tolist()
    return ([0, *cuts], [*cuts, len(values)]) if len(values) else ([], [])


def near_copies(docs: DataFrame, size: int = 5, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id``, a 64-bit
    integer, and ``text``): how many distinct ``size``-word shingles the text has, the smallest
    document that links reach, and whether that is the document itself. Two documents link when
    their common shingles are at least ``percent`` of all their shingles. The bands are made for
    80% or more; far below that, a growing share of the links would be missed.

    Words lie between ASCII white space, with A-Z in lower case. A shorter text is one shingle
    of all its words. A null or empty text, or one of white space only, has no shingle and is a
    component of its own. Equal texts always link. A row without doc_id links with nothing; its
    component and ``kept`` are null. Rows that share a doc_id are judged by their own texts.
    Other columns are ignored."""
    signed = cut_lineage(signatures(docs, size))
    held = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = cut_lineage(held.groupBy(F.col("set_id").alias("node")).agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")))

    in_band = sets.select("node", F.explode("bands").alias("band"))
    shared = in_band.groupBy("band").agg(F.min("node").alias("centre"), F.count("*").alias("held")).where("held > 1")
    shared = cut_lineage(in_band.join(shared, "band").select("band", "node", "centre"))
    about = sets.select("node", "doc_id", "n")

    # All sets of a band against one of them.
    pairs = shared.where("node <> centre").select("node", F.col("centre").alias("group")).distinct()
    stars = pairs.withColumn("probe", F.lit(False)).union(pairs.select(F.col("group").alias("node"), "group", F.lit(True)).distinct())
    stars = cut_lineage(stars.join(about, "node").withColumn("label", F.col("node")))
    classes = cut_lineage(components(confirmed_links(stars, docs, size, percent)))

    # Bands with sets that are still apart: everything against all but the largest class.
    labelled = shared.join(classes, "node", "left").select("band", "node", F.coalesce("component", "node").alias("label"))
    apart = labelled.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.min("node").alias("b")).where("low <> high")
    apart = cut_lineage(labelled.join(apart.select("band", "b"), "band").select(F.col("node").alias("a"), "b", "label").distinct())
    groups = components(apart).select("node", F.col("component").alias("group"))
    members = groups.join(apart.select(F.col("a").alias("node"), "label").distinct(), "node").join(about, "node")
    largest = members.groupBy("group", "label").agg(F.sum("n").alias("n")).groupBy("group").agg(
        F.max(F.struct("n", "label"))["label"].alias("largest"))
    members = cut_lineage(members.join(largest, "group").withColumn("probe", F.col("label") != F.col("largest")))
    links = confirmed_links(members, docs, size, percent)
    classes = components(links.union(classes.select("node", "component")))

    # From sets back to documents, whose smallest names the class.
    named = sets.join(classes, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    first = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = cut_lineage(named.join(first, "component").select(F.col("node").alias("set_id"), "component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
    return signed.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
