"""A positional inverted index over documents, searched for benchmark phrases.

The index is a table of segments. A segment covers some hundred kilobytes of consecutive
texts: its terms, and for each term the sorted positions where it occurs. Spark writes, reads
and passes on many rows at once, so a task's memory depends on how large one segment is, not
on how much text the task is given. Documents never leave
their segment, so a search needs no shuffle: it starts from a phrase's rarest term, shifts
that list by the term's place in the phrase, and keeps the starts that the lists of the
other terms confirm, rarest first.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.arrow import LOWER_ASCII, chunks, list_array
from loanlens.llm.words import split_words
from loanlens.session import cut_lineage

# Words are runs of ASCII letters, digits and all non-ASCII characters, in lower case.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER_ASCII)
PHRASES_AT_ONCE = 100_000
SEGMENT_BYTES = 256 << 10  # of text, unless a single text is longer
ROW_GROUP_BYTES = 8 << 20  # a reader holds a whole row group of segments

SEGMENTS = "segment long, documents array<long>, lengths array<int>, terms array<string>, held array<int>, positions binary"
MATCHES = "segment long, place int, doc_id long, n_words long, matches array<struct<item_id: string, start: int, length: int>>"


def build_index(docs: DataFrame) -> DataFrame:
    """The index over the whole ``text`` of every row, stored once. ``lengths`` are the
    documents' word counts; ``held`` says how many of ``positions`` (32-bit, counted from
    the segment's first word) belong to each term. Null and empty texts have no words."""
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in chunks(batch["text"], SEGMENT_BYTES):
                words, lengths = split_words(part, WORD_BYTES)
                coded = words.dictionary_encode()
                number = coded.indices.to_numpy(zero_copy_only=False)
                positions = np.argsort(number, kind="stable").astype(np.int32)
                held = np.bincount(number, minlength=len(coded.dictionary)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array([secrets.randbits(63)], pa.int64()), list_array([len(part)], batch["doc_id"].slice(done, len(part))),
                    list_array([len(part)], pa.array(lengths, pa.int32())),
                    list_array([len(held)], coded.dictionary.cast(pa.string())),
                    list_array([len(held)], pa.array(held)), pa.array([positions.tobytes()], pa.binary()),
                ], ["segment", "documents", "lengths", "terms", "held", "positions"])
                done += len(part)

    return cut_lineage(docs.select("doc_id", "text").mapInArrow(segments, SEGMENTS), **{"parquet.block.size": ROW_GROUP_BYTES})


def phrase_windows(items: DataFrame, length: int) -> DataFrame:
    """``item_id, words``: every run of ``length`` words of each item's text. An item of
    fewer words is one phrase; one without words, or with a null text, has none."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = split_words(batch["text"], WORD_BYTES)
            words, ends = words.to_pylist(), np.cumsum(counts).tolist()
            rows = [(item, words[i:min(i + length, end)]) for item, end, n in zip(batch["item_id"].to_pylist(), ends, counts.tolist()) if n
                    for i in range(end - n, max(end - length, end - n) + 1)]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in rows], pa.string()), pa.array([x[1] for x in rows], pa.list_(pa.string()))], ["item_id", "words"])

    return items.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(cut, "item_id string, words array<string>")


class Segment:
    """One row of the index, ready to be searched."""

    def __init__(self, row: dict[str, pa.Scalar]):
        self.documents = row["documents"].values
        self.lengths = row["lengths"].values.to_numpy()
        self.ends = np.cumsum(self.lengths, dtype=np.int64)
        self.terms = row["terms"].values
        self.held = row["held"].values.to_numpy().astype(np.int64)
        self.first = np.cumsum(self.held) - self.held
        self.positions = np.frombuffer(row["positions"].as_py(), dtype=np.int32)
        # All lists in one sorted array: the term's number, then the position.
        self.postings = (np.repeat(np.arange(len(self.held)), self.held) << 32) | self.positions

    def search(self, words: pa.DictionaryArray, sizes: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """The phrases found and where each begins. ``words`` holds all phrases' words one
        after the other, ``sizes`` their lengths, none of them 0. With ``slop``, each word may
        stand that many places before or after its own, in the same document."""
        term = pc.fill_null(pc.index_in(words.dictionary, self.terms), -1).to_numpy(zero_copy_only=False).astype(np.int64)[words.indices.to_numpy()]
        if not len(sizes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        # Few phrases have all their words in a segment, and only those are looked for.
        likely = np.minimum.reduceat(term, np.cumsum(sizes) - sizes) >= 0
        term, sizes = term[np.repeat(likely, sizes)], sizes[likely]
        phrase = np.repeat(np.arange(len(sizes)), sizes)
        begin = np.cumsum(sizes) - sizes
        count = self.held[term]
        order = np.lexsort((count, phrase))  # within each phrase the rarest term first
        place, term, count = (np.arange(len(term)) - begin[phrase])[order], term[order], count[order]

        found = np.arange(len(sizes))
        rows = count[begin]
        at = np.repeat(self.first[term[begin[found]]] - (np.cumsum(rows) - rows), rows) + np.arange(rows.sum())
        start, found = self.positions[at].astype(np.int64) - np.repeat(place[begin[found]], rows), np.repeat(found, rows)
        document = np.searchsorted(self.ends, start + place[begin[found]], side="right")
        low, high = self.ends[document] - self.lengths[document], self.ends[document]
        for k in range(1, int(sizes.max(initial=0))):
            more = sizes[found] > k
            i = begin[found] + np.where(more, k, 0)
            wanted = start + place[i]
            least, most = np.maximum(wanted - slop, low), np.minimum(wanted + slop, high - 1)
            at = np.searchsorted(self.postings, (term[i] << 32) | np.maximum(least, 0))
            next_one = self.postings[np.minimum(at, len(self.postings) - 1)]
            kept = ~more | ((at < len(self.postings)) & (least <= most) & (next_one <= ((term[i] << 32) | np.maximum(most, 0))))
            found, start, low, high = found[kept], start[kept], low[kept], high[kept]
        return np.flatnonzero(likely)[found], np.clip(start, low, high - 1)


def search(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Each indexed row's word count and the phrases it holds: ``doc_id, n_words, matches``
    (``item_id``, first word and length in words, counted from the document's start).

    ``phrases`` has ``item_id`` and ``words``. With ``slop`` 0 the words must follow each
    other exactly; otherwise each may stand up to ``slop`` places from its own. Phrases are
    sent to the segments in blocks of about 100,000, however many there are."""
    spark = index.sparkSession
    phrases = cut_lineage(phrases)
    blocks = phrases.count() // PHRASES_AT_ONCE + 1
    block = F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks))

    def one_block(number: int) -> DataFrame:
        shared = spark.sparkContext.broadcast([(r.item_id, r.words) for r in phrases.where(block == number).collect()])

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = pa.array([x[0] for x in shared.value], pa.string())
            sizes = np.array([len(x[1]) for x in shared.value], dtype=np.int64)
            words = pa.array([w for x in shared.value for w in x[1]], pa.string()).dictionary_encode()
            for batch in batches:
                for row in range(batch.num_rows):
                    segment = Segment({name: batch[name][row] for name in batch.schema.names})
                    found, start = segment.search(words, sizes, slop)
                    order = np.lexsort((found, start))
                    found, start = found[order], start[order]
                    document = np.searchsorted(segment.ends, start, side="right")
                    inside = start - (segment.ends - segment.lengths)[document]
                    matches = pa.StructArray.from_arrays([
                        items.take(pa.array(found)), pa.array(inside, pa.int32()), pa.array(sizes[found], pa.int32()),
                    ], ["item_id", "start", "length"])
                    places = pa.array(np.arange(len(segment.lengths)), pa.int32())
                    yield pa.RecordBatch.from_arrays([
                        pa.array([batch["segment"][row].as_py()] * len(places), pa.int64()), places, segment.documents, pa.array(segment.lengths, pa.int64()),
                        list_array(np.bincount(document, minlength=len(segment.lengths)), matches),
                    ], ["segment", "place", "doc_id", "n_words", "matches"])

        return index.mapInArrow(find, MATCHES)

    found = reduce(DataFrame.union, [one_block(i) for i in range(blocks)])
    if blocks > 1:  # each block has a row for every document
        found = found.groupBy("segment", "place").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"))
    return found.select("doc_id", "n_words", "matches")


def contamination(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """Which documents hold passages of the benchmark ``items`` (``item_id``, ``text``).

    One row for each row of ``docs``: ``doc_id``; ``n_words``; ``n_hit``, its words inside
    any run of ``length`` words that an item has too (items with fewer words count whole);
    and ``items``, the ids of those items as sorted strings. Null and empty texts have no
    words and no hits. An item whose id is null still counts as a hit but has no id to
    list. Other columns are ignored."""
    found = search(build_index(docs), phrase_windows(items, length))
    words = F.transform("matches", lambda m: F.sequence(m["start"], m["start"] + m["length"] - 1))
    return found.select(
        "doc_id", "n_words", F.size(F.array_distinct(F.flatten(words))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.array_compact(F.col("matches.item_id")))).alias("items"))
