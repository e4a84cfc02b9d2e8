"""Preference pairs for training: one prompt and two completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role: string, text: string>>"


def opening(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"))


def closing() -> Column:
    return F.lit("<|end|>\n")


def rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda x: F.concat(opening(x), F.coalesce(x["text"], F.lit("")), closing())), "")


def masked(turns: Column) -> Column:
    """The turns as pieces of text with ``train``: true for what the assistant writes, with
    the mark that ends its turn, and false for everything else."""
    def pieces(turn: Column) -> Column:
        own = F.coalesce(turn["role"] == "assistant", F.lit(False))
        return F.array(
            F.struct(opening(turn).alias("text"), F.lit(False).alias("train")),
            F.struct(F.concat(F.coalesce(turn["text"], F.lit("")), closing()).alias("text"), own.alias("train")))

    return F.flatten(F.transform(turns, pieces))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Render ``chosen`` and ``rejected``, each a list of turns with ``role`` and ``text``.

    The longest run of equal turns at the start of both becomes ``prompt``, rendered once;
    ``n_shared`` is its number of turns. The rest of each conversation becomes
    ``chosen_completion`` and ``rejected_completion``: lists of pieces with ``text`` and
    ``train``, to be joined in order. A null list is a conversation without turns, a null
    text an empty one; two null roles are equal. Equal conversations, or one that the other
    only continues, leave an empty completion. The other columns of ``pairs`` are kept,
    except ones with the names of the new columns."""
    turns = lambda name: F.coalesce(F.transform(name, lambda x: F.struct(x["role"].alias("role"), F.coalesce(x["text"], F.lit("")).alias("text"))), F.array().cast(TURNS))
    pairs = pairs.withColumn("_chosen", turns("chosen")).withColumn("_rejected", turns("rejected"))
    both = F.least(F.size("_chosen"), F.size("_rejected"))
    equal = F.zip_with(F.slice("_chosen", F.lit(1), both), F.slice("_rejected", F.lit(1), both), lambda x, y: x.eqNullSafe(y))
    first_other = F.array_position(equal, F.lit(False))
    pairs = pairs.withColumn("n_shared", F.when(first_other > 0, first_other - 1).otherwise(both).cast("int"))
    rest = lambda name: F.slice(name, F.col("n_shared") + 1, F.size(name))
    return pairs.withColumns({
        "prompt": rendered(F.slice("_chosen", F.lit(1), F.col("n_shared"))),
        "chosen_completion": masked(rest("_chosen")), "rejected_completion": masked(rest("_rejected")),
    }).drop("_chosen", "_rejected", "chosen", "rejected")
