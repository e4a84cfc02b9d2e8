"""A Brown language model: words belong to classes, and classes follow each other.

The chance of a word is that of its class after the class before, times that of the word
among its class's words. The classes come from exchange clustering: starting from classes
of similar frequency, each item in turn moves to the class that makes the training text
most likely. Items are the most common words, and groups of all others by their endings.
Then every other word that is common enough to judge moves, in parallel rounds, to the class
that fits its own neighbours best. Only rare and unknown words keep the class of their ending.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.arrow import chunks
from loanlens.llm.words import split_words
from loanlens.session import cut_lineage

END = "\n"  # the token after each text's last word; no word can contain it
CLASSES = 48  # at least; larger corpora have more
OWN_ITEMS = 1024  # words that the first classes are made from one by one
ENDINGS = 512  # groups of the other words
AT_HAND = 1 << 18  # most common words whose counts every task knows; the others are joined
SWEEPS = 12
LEAST_COUNT = 5  # training tokens of a word whose neighbours decide its class
ROUNDS = 2
LARGE_CHUNK = 12 << 20


def coded_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct tokens, all tokens as numbers of them with an end after each text, and the
    texts' token counts. The end is number 0."""
    words, counts = split_words(texts)
    coded = words.dictionary_encode()
    numbers = np.insert(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1, np.cumsum(counts), 0)
    return pa.concat_arrays([pa.array([END], pa.large_string()), coded.dictionary.cast(pa.large_string())]), numbers, counts + 1


def count_tokens(docs: DataFrame) -> DataFrame:
    """``word, n`` over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch["text"], LARGE_CHUNK):
                words, numbers, _ = coded_tokens(part)
                yield pa.RecordBatch.from_arrays([words.cast(pa.string()), pa.array(np.bincount(numbers, minlength=len(words)))], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_common(counts: DataFrame) -> pa.Table:
    """``word, n`` for at most ``AT_HAND`` words, most common first. Words of a similar
    count are all taken or all left, so that the driver receives no more than these rows."""
    level = F.floor(F.log2("n") * 16)
    lowest, held = None, 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        held += row["count"]
        if held > AT_HAND:
            break
        lowest = row["level"]
    return counts.where(level >= F.lit(lowest)).toArrow().sort_by([("n", "descending"), ("word", "ascending")])


def items_of(words: pa.Array, common: pa.Array) -> np.ndarray:
    """Each word's item: its place among the first ``OWN_ITEMS`` common words, or the group
    of its last three characters."""
    place = pc.fill_null(pc.index_in(words, common.slice(0, OWN_ITEMS)), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    endings = pc.utf8_slice_codeunits(words, -3).to_numpy(zero_copy_only=False).astype(object)
    group = (pd.util.hash_array(endings, categorize=False) % np.uint64(ENDINGS)).astype(np.int64) if len(words) else place
    return np.where(place >= 0, place, OWN_ITEMS + group)


def count_pairs(docs: DataFrame, common: pa.Array) -> np.ndarray:
    """How often each item follows each other, as a matrix of fixed size."""
    size = OWN_ITEMS + ENDINGS
    shared = docs.sparkSession.sparkContext.broadcast(common.slice(0, OWN_ITEMS).to_pylist())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, known = np.zeros(size * size, dtype=np.int64), pa.array(shared.value, pa.large_string())
        for batch in batches:
            for part in chunks(batch["text"]):
                words, numbers, _ = coded_tokens(part)
                items = items_of(words, known)[numbers]
                before = np.concatenate([items_of(words[:1], known), items[:-1]])
                total += np.bincount(before * size + items, minlength=size * size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "n"])

    pairs = docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros(size * size, dtype=np.int64)
    matrix[pairs["pair"].to_numpy()] = pairs["n"].to_numpy()
    return matrix.reshape(size, size)


def exchange(pairs: np.ndarray, end: int, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Each item's class. The end of a text keeps class 0 to itself."""
    weight = pairs.sum(axis=0)
    order = np.argsort(-weight, kind="stable")
    of = np.zeros(len(pairs), dtype=np.int64)
    of[order] = 1 + np.arange(len(pairs)) % (classes - 1)
    of[end] = 0
    member = np.eye(classes)[of]
    table = member.T @ pairs @ member
    gain = lambda x: x * np.log(np.maximum(x, 1))
    for _ in range(sweeps):
        moved = 0
        for item in order[(weight[order] > 0) & (order != end)]:
            own = of[item]
            to, since, itself = pairs[item] @ member, pairs[:, item] @ member, pairs[item, item]
            to[own] -= itself
            since[own] -= itself
            # The table without the item, then with it in each class in turn.
            table[own] -= to
            table[:, own] -= since
            table[own, own] -= itself
            rows, columns = table.sum(axis=1), table.sum(axis=0)
            corner = np.diag(table)
            better = (gain(table + to) - gain(table)).sum(axis=1) + (gain(table + since[:, None]) - gain(table)).sum(axis=0)
            better += gain(corner + to + since + itself) - gain(corner + to) - gain(corner + since) + gain(corner)
            better -= gain(rows + to.sum() + itself + since) - gain(rows + since) + gain(columns + since.sum() + itself + to) - gain(columns + to)
            better[0] = -np.inf
            best = int(np.argmax(better))
            best = own if better[best] <= better[own] + 1e-9 else best
            table[best] += to
            table[:, best] += since
            table[best, best] += itself
            member[item, own], member[item, best], of[item] = 0, 1, best
            moved += best != own
        if not moved:
            break
    return of


@dataclass(frozen=True)
class WordClasses:
    """The class of every word: 10 bytes for each word with a class of its own."""
    common: list[str]
    items: np.ndarray  # class of each item
    keys: np.ndarray  # sorted hashes of the other words that have their own class
    classes: np.ndarray  # of these words

    def places(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place in ``keys``, and whether it is there."""
        keys = word_keys(words)
        place = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        return place, self.keys[place] == keys if len(self.keys) else np.zeros(len(keys), dtype=bool)

    def of(self, words: pa.Array) -> np.ndarray:
        place, own = self.places(words)
        first = self.items[items_of(words, pa.array(self.common, pa.large_string()))]
        return np.where(own, self.classes[place], first) if len(self.keys) else first


def word_keys(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False).view(np.int64) if len(words) else np.zeros(0, np.int64)


def own_words(counts: DataFrame, first: WordClasses) -> WordClasses:
    """``first`` with a place for each further word of ``LEAST_COUNT`` tokens or more."""
    shared = counts.sparkSession.sparkContext.broadcast(first)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["word"].cast(pa.large_string())
            words = words.filter(pc.invert(pc.is_in(words, pa.array(shared.value.common, pa.large_string()))))
            yield pa.RecordBatch.from_arrays([pa.array(word_keys(words)), pa.array(shared.value.of(words).astype(np.int16))], ["key", "class"])

    found = counts.where((F.col("n") >= LEAST_COUNT) & (F.col("word") != END)).select("word").mapInArrow(keyed, "key long, class short").toArrow()
    keys, at = np.unique(found["key"].to_numpy(), return_index=True)
    return replace(first, keys=keys, classes=found["class"].to_numpy()[at])


def count_neighbours(docs: DataFrame, held: WordClasses, classes: int, words_too: bool) -> DataFrame:
    """``place, context, n``: how often each class follows each other (place -1), and with
    ``words_too`` how often each word of ``held.keys`` has each class before and after it."""
    shared = docs.sparkSession.sparkContext.broadcast(held)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(classes * classes, dtype=np.int64)
        for batch in batches:
            for part in chunks(batch["text"], LARGE_CHUNK):
                words, numbers, _ = coded_tokens(part)
                of = shared.value.of(words)[numbers].astype(np.int64)
                before = np.concatenate([[0], of[:-1]]).astype(np.int64)
                total += np.bincount(before * classes + of, minlength=classes * classes)
                if words_too:
                    place, own = shared.value.places(words)
                    at = np.flatnonzero(own[numbers])
                    base = place[numbers[at]] * (2 * classes)
                    pairs, n = np.unique(np.concatenate([base + before[at], base + classes + of[np.minimum(at + 1, len(of) - 1)]]), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(pairs // (2 * classes)), pa.array((pairs % (2 * classes)).astype(np.int32)), pa.array(n.astype(np.int64))], ["place", "context", "n"])
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(seen), -1)), pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["place", "context", "n"])

    return docs.select("text").mapInArrow(count, "place long, context int, n long").groupBy("place", "context").agg(F.sum("n").alias("n"))


def class_table(neighbours: DataFrame, classes: int) -> np.ndarray:
    pairs = neighbours.where("place = -1").select("context", "n").toArrow()
    table = np.zeros(classes * classes)
    table[pairs["context"].to_numpy()] = pairs["n"].to_numpy()
    return table.reshape(classes, classes)


def reassigned(docs: DataFrame, held: WordClasses, classes: int) -> WordClasses:
    """One round: every word of ``held.keys`` moves to the class that makes its neighbours
    and itself most likely, given the table of the classes so far."""
    neighbours = cut_lineage(count_neighbours(docs, held, classes, True))
    table = class_table(neighbours, classes)
    size = table.sum(axis=0) + 1
    smooth = np.log(table + np.outer(size, size) / size.sum() ** 2)
    # For each context, a class before or after the word, what one such neighbour adds.
    fit = np.concatenate([smooth, smooth.T]) - np.log(size)
    fit[:, 0] = -np.inf
    shared = docs.sparkSession.sparkContext.broadcast(fit)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                lists = part["seen"]
                row = pc.list_parent_indices(lists).to_numpy()
                context, n = (lists.flatten().field(i).to_numpy() for i in (0, 1))
                seen = np.zeros((len(part), len(shared.value)))
                seen[row, context] = n
                yield pa.RecordBatch.from_arrays([part["place"], pa.array(np.argmax(seen @ shared.value[:, 1:], axis=1).astype(np.int16) + np.int16(1))], ["place", "class"])

    found = neighbours.where("place >= 0").groupBy("place").agg(F.collect_list(F.struct("context", "n")).alias("seen")).mapInArrow(
        choose, "place long, class short").toArrow()
    moved = held.classes.copy()
    moved[found["place"].to_numpy()] = found["class"].to_numpy()
    return replace(held, classes=moved)


@dataclass(frozen=True)
class ClassModel:
    counts: DataFrame  # word, n: every training token
    common: pa.Table  # the most common of them, sorted
    classes: WordClasses
    follow: np.ndarray  # log10 chance of a class after another
    size: np.ndarray  # training tokens in each class
    unseen: np.ndarray  # log10 chance of a word without a count, in each class
    discount: float
    tokens: int
    distinct: int


def train(docs: DataFrame) -> ClassModel:
    """Learn from the whole ``text`` of every row; a null text has only its end."""
    counts = cut_lineage(count_tokens(docs))
    tokens, distinct, once, two = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    common = most_common(counts)
    words = common["word"].combine_chunks().cast(pa.large_string())
    pairs = count_pairs(docs, words)
    end = int(items_of(pa.array([END], pa.large_string()), words)[0])
    n_classes = max(CLASSES, int(tokens ** 0.25))
    classes = WordClasses(words.slice(0, OWN_ITEMS).to_pylist(), exchange(pairs, end, n_classes), np.zeros(0, np.int64), np.zeros(0, np.int16))
    classes = own_words(counts, classes)
    for _ in range(ROUNDS if len(classes.keys) else 0):
        classes = reassigned(docs, classes, n_classes)
    table = class_table(count_neighbours(docs, classes, n_classes, False), n_classes)
    size = table.sum(axis=0) + 1
    follow = np.log10((table + size / size.sum()) / (table.sum(axis=1, keepdims=True) + 1))
    # Each known word gives up a part of a count to the words that are still unknown.
    discount = min(0.9, max(0.1, once / (once + 2 * two) if once else 0.1))
    shared = docs.sparkSession.sparkContext.broadcast(classes)

    def types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of = shared.value.of(batch["word"].cast(pa.large_string()))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(n_classes)), pa.array(np.bincount(of, minlength=n_classes))], ["class", "n"])

    held = np.zeros(n_classes)
    for row in counts.select("word").mapInArrow(types, "class long, n long").groupBy("class").agg(F.sum("n").alias("n")).collect():
        held[row["class"]] = row.n
    return ClassModel(counts, common, classes, follow, size, np.log10((held * discount + 1) / size), discount, tokens, distinct)


def score(docs: DataFrame, model: ClassModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score``: for each text the log10 chance that
    the class model gives it, and that of a word-frequency model with 0.1 added to each
    count. Dividing ``-score`` by ``n_tokens`` gives the log10 perplexity.

    A null or empty text is its end alone. Rows with the same doc_id are scored as one;
    rows without one are left out."""
    shared = docs.sparkSession.sparkContext.broadcast((
        model.common["word"].combine_chunks().cast(pa.large_string()), model.common["n"].to_numpy(), model.classes, model.follow, model.size, model.discount))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, held, classes, follow, size, discount = shared.value
        for batch in batches:
            done = 0
            for part in chunks(batch["text"]):
                ids = batch["doc_id"].slice(done, len(part)).to_numpy(zero_copy_only=False)
                done += len(part)
                words, numbers, counts = coded_tokens(part)
                of = classes.of(words).astype(np.int64)
                place = pc.fill_null(pc.index_in(words, common), -1).to_numpy(zero_copy_only=False).astype(np.int64)
                known = place >= 0
                n = np.where(known, held[place] if len(held) else 0, 0)
                sequence = of[numbers]
                steps = follow[np.concatenate([of[:1], sequence[:-1]]), sequence]
                own = np.where(known, np.log10(np.maximum(n - discount, 0.05) / size[of]), 0)[numbers]
                base = np.where(known, np.log10(n + 0.1), 0)[numbers]
                text = np.repeat(np.arange(len(part)), counts)
                total = lambda x: np.bincount(text, weights=x, minlength=len(part))
                # The other words of each text wait for their counts.
                rare = np.flatnonzero(~known[numbers])
                pair, times = np.unique(text[rare] * len(words) + numbers[rare], return_counts=True)
                at, word = pair // len(words), pair % len(words)
                none = np.zeros(len(pair))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([ids, ids[at]])), pa.concat_arrays([pa.nulls(len(part), pa.string()), words.take(pa.array(word)).cast(pa.string())]),
                    pa.array(np.concatenate([np.zeros(len(part), np.int64), of[word]]).astype(np.int32)),
                    pa.array(np.concatenate([counts, times]).astype(np.int64)),
                    pa.array(np.concatenate([total(known[numbers]), none]).astype(np.int64)),
                    pa.array(np.concatenate([total(base), none])), pa.array(np.concatenate([total(own + steps), none])),
                ], ["doc_id", "word", "class", "times", "known", "base", "score"])

    parts = docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(
        measure, "doc_id long, word string, class int, times long, known long, base double, score double")
    parts = cut_lineage(parts)
    whole = parts.where("word IS NULL").select("doc_id", F.col("times").alias("n_tokens"), "known", "base", "score")
    of_class = lambda values: F.get(F.array(*[F.lit(float(x)) for x in values]), F.col("class"))
    seen = F.log10(F.greatest(F.col("n") - model.discount, F.lit(0.05)) / of_class(model.size))
    rare = parts.where("word IS NOT NULL").join(model.counts, "word", "left").select(
        "doc_id", F.lit(0).cast("long").alias("n_tokens"), F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0).alias("known"),
        (F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("base"),
        (F.col("times") * F.coalesce(seen, of_class(model.unseen))).alias("score"))
    scale = float(np.log10(model.tokens + 0.1 * (model.distinct + 1)))
    return whole.union(rare).groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("known").alias("n_known"),
        (F.sum("base") - F.sum("n_tokens") * scale).alias("base_score"), F.sum("score").alias("score"))
