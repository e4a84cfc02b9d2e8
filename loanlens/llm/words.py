"""Words of whole text columns as 64-bit hashes, without a Python object for each word."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from loanlens.llm.arrow import LOWER_ASCII
from loanlens.llm.perfect_hash import mix


def translated(texts: pa.Array, table: bytes) -> pa.Array:
    """The texts with every byte replaced by ``table``, which keeps bytes from 0x80 up;
    nulls become empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    texts = pa.concat_arrays([texts, pa.array([""], pa.large_string())])  # a copy that starts at offset 0
    _, offsets, content = texts.buffers()
    changed = content.to_pybytes().translate(table) if content else b""
    return pa.LargeStringArray.from_buffers(len(texts) - 1, offsets, pa.py_buffer(changed))


def split_words(texts: pa.Array, table: bytes = LOWER_ASCII) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space, after ``table`` has been applied, and how many
    of them each text has."""
    lists = pc.ascii_split_whitespace(translated(texts, table))
    words = lists.flatten()
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(real)])
    ends = lists.offsets.to_numpy()
    return words.filter(pa.array(real)), np.diff(before[ends - ends[0]])


def word_hashes(texts: pa.Array, table: bytes = LOWER_ASCII) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word in order, and how many words each text has."""
    words, counts = split_words(texts, table)
    coded = words.dictionary_encode()
    known = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    return known[coded.indices.to_numpy(zero_copy_only=False)] if len(known) else np.zeros(0, np.uint64), counts


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``size`` words. A shorter
    text is one run of all its words; one without words has none."""
    hashes, counts = word_hashes(texts)
    starts = np.cumsum(counts) - counts

    def runs(first: np.ndarray, length: int) -> np.ndarray:
        total = np.full(len(first), length, dtype=np.uint64)
        for k in range(length):
            total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[first + k]
        return mix(total, 0)

    every = runs(np.arange(max(0, len(hashes) - size + 1)), size)
    short = {k: runs(starts[counts == k], k) for k in range(1, size)}
    taken = dict.fromkeys(short, 0)
    sets = []
    for start, count in zip(starts.tolist(), counts.tolist()):
        if count >= size:
            sets.append(np.unique(every[start:start + count - size + 1]))
        elif count:
            sets.append(short[count][taken[count]:taken[count] + 1])
            taken[count] += 1
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
