"""Lines that many documents repeat, found through sharded minimal perfect hashes.

Each shard is a perfect hash over the lines it holds and, under a line's number, a
fingerprint, how many documents have the line and the first of them. The lines of all
documents look themselves up in these arrays. The few lines that make up a large share of
all lines have a shard of their own, which every task has at hand, so that no task has to
answer for one very common line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.arrow import LOWER_ASCII, chunks
from loanlens.llm.perfect_hash import PerfectHash
from loanlens.llm.words import translated
from loanlens.session import cut_lineage

LINES_A_SHARD = 1 << 17
COMMON_SHARE = 4096  # a line of more than one in so many has its place in the common shard

SHARD = "shard int, sizes binary, words binary, before binary, fingerprints binary, counts binary, owners binary"


def line_keys(texts: pa.Array, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each line of at least ``least`` characters, without the white space around it
    and with A-Z in lower case: its 64-bit hash, a second one as fingerprint, its text's
    place in ``texts`` and its place among the text's lines."""
    lists = pc.split_pattern(translated(texts, LOWER_ASCII), "\n")
    lines = pc.ascii_trim_whitespace(lists.flatten())
    counts = np.diff(lists.offsets.to_numpy())
    text = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(len(lines)) - np.repeat(np.cumsum(counts) - counts, counts)
    long = pc.greater_equal(pc.utf8_length(lines), least)
    digests = b"".join(map(xxhash.xxh3_128_digest, lines.filter(long).cast(pa.large_binary()).to_pylist()))
    pairs = np.frombuffer(digests, dtype=np.uint64).reshape(-1, 2)
    long = long.to_numpy(zero_copy_only=False)
    return pairs[:, 0], pairs[:, 1], text[long], number[long]


class Shard:
    """The arrays of one shard, as a row of the index holds them."""

    def __init__(self, row: dict[str, bytes]):
        array = lambda name, kind: np.frombuffer(row[name], dtype=kind)
        self.hash = PerfectHash(array("sizes", np.int64), array("words", np.uint64), array("before", np.int64))
        self.fingerprints, self.counts, self.owners = array("fingerprints", np.uint64), array("counts", np.int64), array("owners", np.int64)

    @staticmethod
    def build(key: tuple[pa.Scalar, ...], lines: pa.Table) -> pa.Table:
        """One row, or more if different lines share a 64-bit hash: a perfect hash can
        hold only one of them."""
        rows, left = [], np.arange(len(lines))
        keys = lines["line"].to_numpy().view(np.uint64)
        while len(left):
            _, one = np.unique(keys[left], return_index=True)
            index = PerfectHash.build(keys[left[one]])
            place = left[one][np.argsort(index.lookup(keys[left[one]]))]
            rows.append([index.sizes, index.words, index.before, *(lines[x].to_numpy()[place] for x in ("fingerprint", "n_docs", "owner"))])
            left = np.delete(left, one)
        return pa.table([pa.array([key[0].as_py()] * len(rows), pa.int32()), *(pa.array([x.tobytes() for x in column], pa.binary()) for column in zip(*rows))],
                        names=["shard", "sizes", "words", "before", "fingerprints", "counts", "owners"])

    def owner(self, keys: np.ndarray, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether the shard holds each line, and the document that keeps it."""
        if not len(self.owners):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        slot = self.hash.lookup(keys)
        return (slot >= 0) & (self.fingerprints[slot] == fingerprints), self.owners[slot]


def count_lines(docs: DataFrame, least: int) -> DataFrame:
    """``line, fingerprint, n_docs, owner`` for every distinct line. Each task first counts
    the lines of its own texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in chunks(batch["text"]):
                keys, prints, text, _ = line_keys(part, least)
                ids = batch["doc_id"].slice(done, len(part)).to_numpy(zero_copy_only=False)[text]
                done += len(part)
                order = np.lexsort((ids, text, prints, keys))
                keys, prints, text, ids = keys[order], prints[order], text[order], ids[order]
                new_line = np.ones(len(keys), bool)
                new_line[1:] = (keys[1:] != keys[:-1]) | (prints[1:] != prints[:-1])
                new_text = new_line.copy()
                new_text[1:] |= text[1:] != text[:-1]
                first = np.flatnonzero(new_line)
                if len(first):
                    yield pa.RecordBatch.from_arrays([
                        pa.array(keys[first].view(np.int64)), pa.array(prints[first].view(np.int64)),
                        pa.array(np.add.reduceat(new_text.astype(np.int64), first)), pa.array(np.minimum.reduceat(ids, first)),
                    ], ["line", "fingerprint", "n_docs", "owner"])

    counted = docs.select("doc_id", "text").mapInArrow(count, "line long, fingerprint long, n_docs long, owner long")
    return counted.groupBy("line", "fingerprint").agg(F.sum("n_docs").alias("n_docs"), F.min("owner").alias("owner"))


def repeated_lines(docs: DataFrame, least: int = 10, documents: int = 2) -> DataFrame:
    """``doc_id, lines``: the places (from 0) of the lines that a document should lose,
    because at least ``documents`` documents have them and another one keeps them."""
    spark = docs.sparkSession
    docs = docs.where("doc_id IS NOT NULL")
    counted = cut_lineage(count_lines(docs, least))
    total = counted.agg(F.sum("n_docs")).first()[0] or 0
    shards = total // LINES_A_SHARD + 1
    repeated = counted.where(F.col("n_docs") >= documents)
    common = F.col("n_docs") * COMMON_SHARE > total
    placed = repeated.withColumn("shard", F.when(common, -1).otherwise(F.pmod("line", F.lit(shards))).cast("int"))
    index = cut_lineage(placed.groupBy("shard").applyInArrow(Shard.build, SHARD))
    # Fewer than COMMON_SHARE lines can be that common.
    at_hand = spark.sparkContext.broadcast([r.asDict() for r in index.where("shard = -1").collect()])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [Shard(x) for x in at_hand.value]
        for batch in batches:
            done = 0
            for part in chunks(batch["text"]):
                keys, prints, text, number = line_keys(part, least)
                ids = batch["doc_id"].slice(done, len(part)).to_numpy(zero_copy_only=False)[text]
                done += len(part)
                where = (keys.view(np.int64) % shards).astype(np.int32)
                for shard in own:
                    held, owner = shard.owner(keys, prints)
                    where[held] = np.where(owner[held] == ids[held], -2, -1)  # -1: to be dropped
                order = np.argsort(where, kind="stable")
                cuts = np.flatnonzero(np.diff(where[order], prepend=-3))
                for a, b in zip(cuts, np.append(cuts[1:], len(order))):
                    i = order[a:b]
                    if where[i[0]] != -2:
                        yield pa.RecordBatch.from_arrays([
                            pa.array([where[i[0]]], pa.int32()), *(pa.array([x[i].tobytes()], pa.binary()) for x in (keys, prints, ids, number)),
                        ], ["shard", "keys", "prints", "ids", "numbers"])

    asked = docs.select("doc_id", "text").mapInArrow(look_up, "shard int, keys binary, prints binary, ids binary, numbers binary")

    def answer(key: tuple[pa.Scalar, ...], questions: pa.Table, rows: pa.Table) -> pa.Table:
        """The places to drop, for the lines that were sent to one shard."""
        joined = lambda name, kind: np.frombuffer(b"".join(questions[name].to_pylist()), dtype=kind)
        ids, number = joined("ids", np.int64), joined("numbers", np.int64)
        drop = np.zeros(len(ids), bool)
        for row in rows.to_pylist():
            held, owner = Shard(row).owner(joined("keys", np.uint64), joined("prints", np.uint64))
            drop |= held & (owner != ids)
        return pa.table({"doc_id": ids[drop], "line": number[drop].astype(np.int32)})

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, numbers in zip(batch["ids"].to_pylist(), batch["numbers"].to_pylist()):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(ids, np.int64)), pa.array(np.frombuffer(numbers, np.int64).astype(np.int32))], ["doc_id", "line"])

    asked = cut_lineage(asked)
    result = "doc_id long, line int"
    rare = asked.where("shard >= 0").groupBy("shard").cogroup(index.where("shard >= 0").groupBy("shard")).applyInArrow(answer, result)
    return asked.where("shard = -1").mapInArrow(unpack, result).union(rare).groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


def without_repeated_lines(docs: DataFrame, least: int = 10, documents: int = 2) -> DataFrame:
    """``docs`` with lines that several documents share kept only in the first of them.

    Two lines are the same if they are equal without the ASCII white space at their ends
    and with A-Z in lower case. A line of at least ``least`` characters that is in at
    least ``documents`` documents goes from all but the one with the smallest ``doc_id``,
    where every repetition stays. The other lines are joined again, unchanged.

    All columns of ``docs`` are returned, with the new ``text`` and with ``n_lines``, how
    many lines the text had, and ``n_dropped``, how many of them went; columns with these
    two names are replaced. A null text is one
    empty line. Rows without doc_id stay as they are and don't count as documents."""
    dropped = repeated_lines(docs, least, documents).select(F.col("doc_id").alias("_id"), F.col("lines").alias("_lines"))
    # Split before the join, so that a line is looked up by its place and not by splitting again.
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    joined = docs.select(*others, F.split("text", "\n", -1).alias("_parts")).join(dropped, F.col("doc_id") == F.col("_id"), "left")
    n_lines = F.coalesce(F.size("_parts"), F.lit(1))
    stay = F.array_except(F.sequence(F.lit(0), n_lines - 1), "_lines")
    kept = F.when(F.col("_lines").isNull(), F.col("_parts")).otherwise(F.transform(stay, lambda i: F.get("_parts", i)))
    return joined.select(
        *[F.array_join(kept, "\n").alias("text") if c == "text" else c for c in docs.columns if c not in ("n_lines", "n_dropped")],
        n_lines.cast("long").alias("n_lines"), F.coalesce(F.size("_lines"), F.lit(0)).cast("long").alias("n_dropped"))
