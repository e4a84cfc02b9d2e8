"""Quality rules: how far a document's characters and common words lie from real prose.

A text is compared with references by the Jensen-Shannon distance, which is 0 for equal
distributions and 1 for those that have nothing in common. Everything here is a column
expression, evaluated inside the scan of the documents without a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "\\x20\\x09-\\x0D"  # ASCII white space, as a part of a regular expression

# Share of each character class in ordinary prose: letters other than A-Z, capitals A-Z,
# digits, white space, sentence marks, and all other ASCII characters.
CHARACTERS = {"letters": 0.795, "capitals": 0.025, "digits": 0.005, "space": 0.15, "marks": 0.022, "symbols": 0.003}
MARKS = ".,;:?!'\"()-"

# The most common words of each language, most common first. By Zipf's law the r-th of
# them makes up about 1/r of the first one's share.
COMMON_WORDS = {
    "de": "der die und in den von zu das sich mit des auf für ist im nicht dem ein eine als",
    "en": "the of and to a in is that it for was on with as be by are this at from",
    "es": "de la que el en y los las se del un por con no una su para es al lo",
    "fr": "de la le et les en des un du une que est pour par dans avec qui pas sur au",
}
FIRST_SHARE = 0.055

MAX_CHARACTER_DISTANCE = 0.2
MAX_WORD_DISTANCE = 0.3
LEAST_CHARACTERS = 200
LEAST_WORDS = 80

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "character_distance", "word_distance", "base_failed", "kept")


def word_references() -> dict[str, dict[str, float]]:
    """For each language the share of each of its common words."""
    return {language: {word: FIRST_SHARE / (i + 1) for i, word in enumerate(words.split())} for language, words in COMMON_WORDS.items()}


def divergence(p: Column, q: Column) -> Column:
    """What one class with the shares ``p`` and ``q`` adds to the Jensen-Shannon divergence."""
    part = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    return (part(p, q) + part(q, p)) / 2


def distance(total: Column) -> Column:
    return F.sqrt(F.greatest(total, F.lit(0.0)))


def with_words(docs: DataFrame) -> DataFrame:
    """Adds ``_words``, the text's words between ASCII white space."""
    spaced = F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x09-\\x0D]", " ")
    return docs.withColumn("_words", F.array_remove(F.split(spaced, " "), ""))


def with_repeated_words(docs: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: the words inside three-word windows that the text holds at
    least twice. A window's hash and its place share one 64-bit number, so that sorting
    these numbers brings equal windows together."""
    window = F.transform(F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))), lambda word, i: F.call_function(
        "shiftleft", F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)), F.col("_bits")).bitwiseOR(i.cast("long")))
    bits = F.length(F.bin(F.size("_words").cast("long")))
    docs = docs.withColumn("_bits", bits).withColumn("_places", F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1)
    docs = docs.withColumn("_windows", F.sort_array(window))
    equal = lambda i: F.get("_windows", i).bitwiseXOR(F.get("_windows", i + 1)).between(F.lit(0), F.col("_places"))
    twice = F.filter(F.sequence(F.lit(0), F.greatest(F.size("_windows") - 2, F.lit(0))), equal)
    place = lambda i: F.get("_windows", i).bitwiseAND(F.col("_places"))
    covered = F.flatten(F.transform(twice, lambda i: F.concat(F.sequence(place(i), place(i) + 2), F.sequence(place(i + 1), place(i + 1) + 2))))
    return docs.withColumn("n_repeat_words", F.size(F.array_distinct(covered)).cast("long")).drop("_bits", "_places", "_windows")


def with_character_distance(docs: DataFrame) -> DataFrame:
    """Adds ``character_distance`` and the counts that come with it: ``n_characters``,
    ``word_chars`` (those in words) and ``n_symbols`` (any of #*$%&|<>)."""
    without = lambda column, characters: F.regexp_replace(column, f"[{characters}]+", "")
    length = lambda column: F.length(column).cast("long")
    docs = docs.withColumn("_other", without(F.coalesce("text", F.lit("")), "a-z\\x{80}-\\x{10FFFF}"))
    docs = docs.withColumn("_visible", without("_other", SPACE)).withColumn("_signs", without("_visible", "A-Z"))
    docs = docs.withColumn("n_characters", F.coalesce(length("text"), F.lit(0).cast("long")))
    marks = "".join(f"\\{x}" for x in MARKS)
    counts = {
        "letters": F.col("n_characters") - length("_other"), "capitals": length("_visible") - length("_signs"),
        "digits": length("_signs") - length(without("_signs", "0-9")), "space": length("_other") - length("_visible"),
        "marks": length("_signs") - length(without("_signs", marks)), "symbols": length(without("_signs", "0-9" + marks)),
    }
    total = reduce(Column.__add__, (divergence(counts[k] / F.col("n_characters"), F.lit(q)) for k, q in CHARACTERS.items()))
    return docs.withColumn("word_chars", F.col("n_characters") - counts["space"]).withColumn(
        "n_symbols", length("_signs") - length(without("_signs", "#*$%&|<>"))).withColumn(
        "character_distance", F.when(F.col("n_characters") > 0, distance(total))).drop("_other", "_visible", "_signs")


def with_word_distance(docs: DataFrame) -> DataFrame:
    """Adds ``word_distance``: the distance to the closest language, over that language's
    common words and one class for all other words."""
    references = word_references()
    every = sorted({word for shares in references.values() for word in shares})
    written = [form for word in every for form in (word, word.capitalize(), word.upper())]
    docs = docs.withColumn("_common", F.sort_array(F.transform(F.filter("_words", lambda x: x.isin(written)), lambda x: F.lower(x))))
    docs = docs.withColumn("_distinct", F.array_distinct("_common"))
    # In the sorted list a word's count is the way from its first place to the next word's.
    after = lambda i: F.coalesce(F.array_position("_common", F.get("_distinct", i + 1)), F.size("_common") + 1)
    docs = docs.withColumn("_shares", F.transform("_distinct", lambda word, i: F.struct(
        word.alias("word"), ((after(i) - F.array_position("_common", word)) / F.size("_words")).alias("p"))))

    def to_language(shares: dict[str, float]) -> Column:
        reference = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
        known = F.filter(F.transform("_shares", lambda x: F.struct(x["p"].alias("p"), F.try_element_at(reference, x["word"]).alias("q"))), lambda x: x["q"].isNotNull())
        zero = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("p"), F.lit(0.0).alias("q"))
        met = lambda sums, x: F.struct((sums["total"] + divergence(x["p"], x["q"])).alias("total"), (sums["p"] + x["p"]).alias("p"), (sums["q"] + x["q"]).alias("q"))
        common = sum(shares.values())
        # Common words that the text lacks add half their share.
        return F.aggregate(known, zero, met, lambda sums: sums["total"] + (common - sums["q"]) / 2 + divergence(
            F.greatest(1 - sums["p"], F.lit(0.0)), F.lit(1 - common)))

    return docs.withColumn("word_distance", F.when(F.size("_words") > 0, distance(F.least(*map(to_language, references.values()))))).drop("_common", "_distinct", "_shares")


def quality(docs: DataFrame) -> DataFrame:
    """``docs`` with measures of each text and a verdict in ``kept``.

    Added columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with
    a word that equal an earlier line), ``n_repeat_words``, ``character_distance``,
    ``word_distance``, ``base_failed`` (under 50 words, or more than half of them in
    repeated windows) and ``kept``.

    A text that passes the base rules goes if its characters are too far from ordinary
    prose, or its common words from every known language. Short texts scatter widely, so
    the first test needs 200 characters and the second 80 words. A null or empty text has
    zero counts and null distances, and is not kept. Columns of ``docs`` with the name of
    a measure are replaced."""
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n", -1), lambda x: x.rlike(f"[^{SPACE}]"))
    measured = with_word_distance(with_repeated_words(with_character_distance(with_words(docs))))
    measured = measured.withColumn("_lines", lines).withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
    measured = measured.withColumn("n_words", F.size("_words").cast("long")).drop("_words", "_lines")
    measured = measured.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    strange = ((F.col("n_characters") >= LEAST_CHARACTERS) & (F.col("character_distance") > MAX_CHARACTER_DISTANCE)) | (
        (F.col("n_words") >= LEAST_WORDS) & (F.col("word_distance") > MAX_WORD_DISTANCE))
    measured = measured.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(strange, F.lit(False)))
    # As the row of a generator, the measures are evaluated once: a filter on one of them
    # isn't moved below it and into the expressions that the measure is made of.
    return measured.select(*[c for c in docs.columns if c not in MEASURES], F.inline(F.array(F.struct(*MEASURES))))
