"""Documents whose sets of word shingles overlap: an exact Jaccard similarity join.

Texts with equal sets are one set from the start. A shingle that only one set holds can't
link it to another, so a set where such shingles make up more than the allowed difference
has no partner. The remaining sets are grouped by the rare shingles they share, and a
signature tree finds the links within a group: each node holds the bits of all tokens
below it and the range of their set sizes, and two nodes are compared further down only
while their largest possible overlap still reaches the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.arrow import chunks
from loanlens.llm.components import components
from loanlens.llm.perfect_hash import mix
from loanlens.llm.words import shingle_sets
from loanlens.session import cut_lineage

SHINGLES_A_TASK = 1 << 20
LEAF = 16  # sets below the lowest node of a signature tree
SIGNATURE_BITS = 4096


def set_id(shingles: np.ndarray) -> int:
    """The same number for equal sets; 0 for the empty set."""
    return int(np.add.reduce(mix(shingles, 7)).view(np.int64)) if len(shingles) else 0


def set_sizes(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, set_id, n_shingles`` of every document."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(set_id(x), len(x)) for part in chunks(batch["text"]) for x in shingle_sets(part, size)]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.int64()),
            ], ["doc_id", "set_id", "n_shingles"])

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, set_id long, n_shingles long")


def shared_shingles(docs: DataFrame, size: int, bits: int) -> DataFrame:
    """``set_id, shingles``: the shingles that at least two different sets hold, each with
    the number of those sets; ``shingles`` is a part of a set's list. Shingles are dealt by
    their first ``bits`` bits. A part is sent as plain arrays, with the low half of each
    hash, which is enough inside it: two shingles taken for one only add a candidate."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch["text"]):
                sets = {set_id(x): x for x in shingle_sets(part, size) if len(x)}
                if not sets:
                    continue
                tokens = np.concatenate(list(sets.values()))
                owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets.values()])
                ids = np.array(list(sets), dtype=np.int64)
                where = (tokens >> np.uint64(64 - bits)).astype(np.uint16 if bits <= 16 else np.uint32)
                order = np.argsort(where, kind="stable")
                where, tokens, owner = where[order], tokens[order].astype(np.uint32), owner[order]
                cuts = [0, *(np.flatnonzero(np.diff(where)) + 1).tolist(), len(where)]
                rows = []
                for a, b in zip(cuts, cuts[1:]):
                    first = np.concatenate([[0], np.flatnonzero(np.diff(owner[a:b])) + 1])
                    rows.append((int(where[a]), tokens[a:b].tobytes(), ids[owner[a:b][first]].tobytes(),
                                 np.diff(first, append=b - a).astype(np.uint32).tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
                    ["part", "tokens", "ids", "runs"])

    def share(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        joined = lambda name, kind: np.frombuffer(b"".join(group[name].to_pylist()), dtype=kind)
        tokens, ids = joined("tokens", np.uint32), np.repeat(joined("ids", np.int64), joined("runs", np.uint32))
        order = np.lexsort((ids, tokens))
        tokens, ids = tokens[order], ids[order]
        fresh = np.ones(len(tokens), bool)  # copies of a text bring the same set more than once
        fresh[1:] = (tokens[1:] != tokens[:-1]) | (ids[1:] != ids[:-1])
        tokens, ids = tokens[fresh], ids[fresh]
        _, number, held = np.unique(tokens, return_inverse=True, return_counts=True)
        held = held[number]
        tokens, ids, held = tokens[held > 1], ids[held > 1], held[held > 1]
        order = np.argsort(ids, kind="stable")
        tokens, ids, held = tokens[order], ids[order], held[order]
        first = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1))
        full = (np.int64(key[0].as_py()) << 32) | tokens.astype(np.int64)
        listed = pa.StructArray.from_arrays([pa.array(held, pa.int64()), pa.array(full, pa.int64())], ["held", "shingle"])
        return pa.Table.from_arrays([
            pa.array(ids[first]), pa.ListArray.from_arrays(pa.array(np.append(first, len(ids)), pa.int32()), listed),
        ], ["set_id", "shingles"])

    dealt = docs.select("text").mapInArrow(deal, "part int, tokens binary, ids binary, runs binary")
    return dealt.groupBy("part").applyInArrow(share, "set_id long, shingles array<struct<held: long, shingle: long>>")


class SignatureTree:
    """All links between the sets of one task, found by descending pairs of nodes.

    A node is a range of sets, ordered so that neighbours are alike; its children are its
    two halves."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.size = np.array([len(x) for x in sets])
        self.root = np.arange(len(sets))  # the sets known to be connected share a number
        bits = np.zeros((len(sets), SIGNATURE_BITS), dtype=bool)
        for row, shingles in zip(bits, sets):
            row[(shingles % np.uint64(SIGNATURE_BITS)).astype(np.int64)] = True
        self.bits = np.packbits(bits, axis=1).view(np.uint64)
        # Shingles of a set beyond its bits: as many may overlap without a common bit.
        self.beyond = self.size - np.bitwise_count(self.bits).sum(axis=1, dtype=np.int64)
        self.nodes: dict[tuple[int, int], tuple] = {}

    def node(self, a: int, b: int) -> tuple:
        """The node's bits, its smallest and largest set size and most shingles beyond."""
        if (a, b) not in self.nodes:
            self.nodes[a, b] = (np.bitwise_or.reduce(self.bits[a:b]), self.size[a:b].min(), self.size[a:b].max(), self.beyond[a:b].max())
        return self.nodes[a, b]

    def reaches(self, overlap, size_a, size_b):
        """Whether an overlap makes up the threshold's share of the union."""
        return 100 * overlap >= self.percent * (size_a + size_b - overlap)

    def links(self) -> Iterator[tuple[int, int]]:
        """Links that connect all sets of a class; more links inside a class are skipped,
        as they can't change it."""
        stack = [(0, len(self.sets), 0, len(self.sets))]
        while stack:
            a, b, c, d = stack.pop()
            roots = self.root[a:b], self.root[c:d]
            if min(map(np.min, roots)) == max(map(np.max, roots)):
                continue
            if (a, b) != (c, d):
                one, two = self.node(a, b), self.node(c, d)
                most = np.minimum(np.bitwise_count(one[0] & two[0]).sum(dtype=np.int64) + min(one[3], two[3]), min(one[2], two[2]))
                if not self.reaches(most, max(one[1], most), max(two[1], most)):
                    continue
            if b - a <= LEAF and d - c <= LEAF:
                yield from self.compare(a, b, c, d)
                continue
            if (a, b) == (c, d):
                m = (a + b) // 2
                stack += [(a, m, m, b), (m, b, m, b), (a, m, a, m)]
            elif b - a >= d - c:
                stack += [(a, (a + b) // 2, c, d), ((a + b) // 2, b, c, d)]
            else:
                stack += [(a, b, c, (c + d) // 2), (a, b, (c + d) // 2, d)]

    def compare(self, a: int, b: int, c: int, d: int) -> Iterator[tuple[int, int]]:
        common = np.bitwise_count(self.bits[a:b, None] & self.bits[None, c:d]).sum(axis=2, dtype=np.int64)
        sizes = self.size[a:b, None], self.size[None, c:d]
        most = np.minimum(common + np.minimum(self.beyond[a:b, None], self.beyond[None, c:d]), np.minimum(*sizes))
        for i, j in zip(*np.nonzero(self.reaches(most, *sizes))):
            i, j = a + int(i), c + int(j)
            if i < j and self.root[i] != self.root[j]:
                overlap = len(np.intersect1d(self.sets[i], self.sets[j], assume_unique=True))
                if self.reaches(overlap, self.size[i], self.size[j]):
                    self.root[self.root == self.root[j]] = self.root[i]
                    yield i, j


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id``, a unique
    64-bit integer, and ``text``): how many distinct ``size``-word shingles the text has,
    and the smallest document that links reach. Two documents link when their common
    shingles are at least ``percent`` of all their shingles.

    Words lie between ASCII white space, with A-Z in lower case. A shorter text is one
    shingle of all its words. A null or empty text, or one of white space only, has no
    shingle and is a component of its own; so is a row without doc_id, whose component is
    null. Other columns are ignored."""
    sets = cut_lineage(set_sizes(docs, size))
    held = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    total = held.agg(F.sum("n_shingles")).first()[0] or 1
    # At least 256 parts: then a list comes in about as many pieces for a small table as for a large one.
    bits = max(8, (total // SHINGLES_A_TASK).bit_length())

    # A set is linked only if it shares one of its first n - percent * n + 1 shingles,
    # ordered by how many sets hold them; those that nobody shares come first.
    shared = shared_shingles(docs.where("doc_id IS NOT NULL"), size, bits)
    listed = shared.groupBy("set_id").agg(F.flatten(F.collect_list("shingles")).alias("shingles"))
    firsts = held.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n"))
    alone = F.col("n") - F.size("shingles")
    free = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - alone
    rare = firsts.join(listed, "set_id").where(free > 0).select(
        "doc_id", "n", F.explode(F.slice(F.array_sort("shingles"), F.lit(1), free.cast("int"))["shingle"]).alias("shingle"))
    rare = cut_lineage(rare)
    centres = rare.groupBy("shingle").agg(F.min("doc_id").alias("b"), F.count("*").alias("m")).where("m > 1")
    groups = components(rare.join(centres, "shingle").select(F.col("doc_id").alias("a"), "b"))

    # Small groups share a task. A large one is cut into blocks; each pair of them is a task.
    members = groups.join(rare.select(F.col("doc_id").alias("node"), "n").distinct(), "node")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n") / SHINGLES_A_TASK).cast("int").alias("blocks"))
    tasks = F.lit(int(2 * total // SHINGLES_A_TASK) + 1)
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != F.col("own"))))
    placed = members.join(blocks, "component").withColumn("own", own).withColumn("other", other).select(
        "node", "component", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), tasks)).otherwise(F.col("component")).alias("task"),
        (F.col("blocks") > 1).alias("cut"), F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def link(group: pa.Table) -> pa.Table:
        group = group.sort_by([("component", "ascending"), ("node", "ascending")])
        found = [x for part in chunks(group["text"].combine_chunks()) for x in shingle_sets(part, size)]
        nodes = group["node"].to_pylist()
        pairs = [(nodes[i], nodes[j]) for i, j in SignatureTree(found, percent).links()]
        return pa.table({"a": pa.array([x[0] for x in pairs], pa.int64()), "b": pa.array([x[1] for x in pairs], pa.int64())})

    texts = docs.select(F.col("doc_id").alias("node"), "text")
    links = placed.join(texts, "node").groupBy("task", "cut", "low", "high").applyInArrow(link, "a long, b long")
    classes = components(links)

    # From sets back to all documents, copies included.
    ids = firsts.join(classes, firsts["doc_id"] == classes["node"], "left").select(
        "set_id", F.coalesce("component", "doc_id").alias("component_id"))
    return sets.join(cut_lineage(ids), "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
