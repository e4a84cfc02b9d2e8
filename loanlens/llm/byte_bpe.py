"""Byte-level BPE: texts to token ids and back, with a public vocabulary's ranks.

A text is split into pre-tokens (words with their leading space, numbers, punctuation,
white space). Most of them are tokens themselves: a minimal perfect hash over the
vocabulary finds those at once. The others start as single bytes in a linked list, and a
heap yields the neighbouring pair with the lowest rank until no pair is in the vocabulary.
"""

from __future__ import annotations

import base64
import functools
import heapq
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.arrow import chunks, list_array
from loanlens.llm.perfect_hash import PerfectHash

# The vocabulary's split pattern.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same pattern for texts in Latin-1, whose letters, numbers and spaces are these bytes.
LETTERS, NUMBERS, SPACES = rb"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", rb"0-9\xb2\xb3\xb9\xbc-\xbe", rb"\t-\r \x85\xa0"
LATIN_SPLIT = (rb" ?[%b]+|'(?:s|t|re|ve|m|ll|d)| ?[%b]+| ?[^%b]+|[%b]+(?![^%b])|[%b]+"
               % (LETTERS, NUMBERS, SPACES + LETTERS + NUMBERS, SPACES, SPACES, SPACES))
MAX_REMEMBERED = 200_000  # pre-tokens a task keeps, about 35 MB
ROWS_AT_ONCE = 256


def rank_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The content of a rank file, by default in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class Encoder:
    """Encodes and decodes with one vocabulary, given as the lines of its rank file."""

    def __init__(self, ranks: bytes):
        pairs = [line.split() for line in ranks.splitlines() if line]
        self.rank = {base64.b64decode(token): int(rank) for token, rank in pairs}
        listed = [None] * (max(self.rank.values(), default=-1) + 1)
        for token, rank in self.rank.items():
            listed[rank] = token
        self.token = pa.array(listed, pa.large_binary())
        tokens = list(self.rank)
        keys = np.array([xxhash.xxh3_64_intdigest(t) for t in tokens], dtype=np.uint64)
        self.index = PerfectHash.build(keys)
        self.slots: list[bytes] = [b""] * len(tokens)
        for token, slot in zip(tokens, self.index.lookup(keys).tolist()):
            self.slots[slot] = token
        self.latin, self.split = re.compile(LATIN_SPLIT), regex.compile(SPLIT)
        self.forget()

    def forget(self) -> None:
        self.number: dict[bytes | str, int] = {}  # of each remembered pre-token
        self.size, self.first, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def pre_tokens(self, text: str | None) -> list[bytes] | list[str]:
        """As bytes in Latin-1 where the text allows it, which splits three times as
        fast, else as strings."""
        try:
            return self.latin.findall((text or "").encode("latin-1"))
        except UnicodeEncodeError:
            return self.split.findall(text)

    def merge(self, word: bytes) -> list[int]:
        """The token ids of a pre-token that is no token itself."""
        rank, end = self.rank.get, len(word)
        base = end + 1
        # Linked parts: a part that starts at i ends at after[i], 0 once it has merged.
        after, before = list(range(1, end + 1)), list(range(-1, end))
        # A pair is one number made of its rank, its start and its end.
        heap = [(r * base + i) * base + i + 2 for i in range(end - 1) if (r := rank(word[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            pair, stop = divmod(heapq.heappop(heap), base)
            i = pair % base
            middle = after[i]
            if not middle or middle == end or after[middle] != stop:
                continue  # one of the two has merged with another neighbour since
            after[i], after[middle], before[stop] = stop, 0, i
            if stop < end and (r := rank(word[i:after[stop]])) is not None:
                heapq.heappush(heap, (r * base + i) * base + after[stop])
            if i and (r := rank(word[before[i]:stop])) is not None:
                heapq.heappush(heap, (r * base + before[i]) * base + stop)
        ids, i = [], 0
        while i < end:
            ids.append(rank(word[i:after[i]]))
            i = after[i]
        return ids

    def remember(self, words: list[bytes | str]) -> None:
        """Encode new pre-tokens and keep their ids for the texts that follow."""
        contents = [x.encode() if isinstance(x, str) else x if x.isascii() else x.decode("latin-1").encode() for x in words]
        keys = np.fromiter(map(xxhash.xxh3_64_intdigest, contents), dtype=np.uint64, count=len(words))
        sizes, ids = [], []
        for content, slot in zip(contents, self.index.lookup(keys).tolist()):
            found = [self.rank[content]] if slot >= 0 and self.slots[slot] == content else self.merge(content)
            sizes.append(len(found))
            ids += found
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        self.size = np.concatenate([self.size, np.array(sizes, np.int64)])
        self.first = np.cumsum(self.size) - self.size
        self.ids = np.concatenate([self.ids, np.array(ids, np.int32)])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """A list of token ids for each text; none for a null or empty text."""
        if len(self.number) > MAX_REMEMBERED:
            self.forget()
        split = [self.pre_tokens(text) for text in texts.to_pylist()]
        words = list(itertools.chain.from_iterable(split))
        if new := list(set(words).difference(self.number)):
            self.remember(new)
        number = np.fromiter(map(self.number.__getitem__, words), dtype=np.int64, count=len(words))
        size = self.size[number]
        ends = np.concatenate([[0], np.cumsum(size)])
        place = np.arange(ends[-1]) + np.repeat(self.first[number] - ends[:-1], size)
        rows = np.diff(ends[np.cumsum([0, *map(len, split)])])
        return list_array(rows, pa.array(self.ids[place], pa.int32()))

    def decode(self, lists: pa.ListArray) -> pa.BinaryArray:
        """The bytes that each list of token ids stands for; none for a null list."""
        tokens = self.token.take(lists.flatten())
        if tokens.null_count:
            raise ValueError("a token id is not in the vocabulary")
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(tokens).to_numpy())])
        rows = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())])
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends[rows].astype(np.int32)), tokens.buffers()[2]])


@functools.lru_cache(maxsize=2)
def encoder(ranks: bytes) -> Encoder:
    """One encoder for each vocabulary and Python worker, kept between tasks."""
    return Encoder(ranks)


def encode(spark: SparkSession, text: Column, ranks: bytes) -> Column:
    """``array<int>``: the token ids of a text column. Special tokens' names in a text are
    ordinary text; a null or empty text has no ids. The vocabulary, a file of fixed size,
    is the only data sent to every executor."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoder(shared.value)
        try:
            for texts in batches:
                parts = [own.encode(part) for part in chunks(texts)]
                yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))
        finally:  # Spark keeps the Python process for tasks of other jobs
            own.forget()
            pa.default_memory_pool().release_unused()

    return ids(text)


def decode(spark: SparkSession, token_ids: Column, ranks: bytes) -> Column:
    """``binary``: the bytes that token ids stand for. A run of ids may end inside a
    character, so the result is bytes; ids outside the vocabulary raise an error. A null
    list gives no bytes."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def content(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoder(shared.value)
        for lists in batches:
            parts = [own.decode(lists.slice(start, ROWS_AT_ONCE)) for start in range(0, len(lists), ROWS_AT_ONCE)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return content(token_ids)
