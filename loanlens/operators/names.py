"""Merchants that may be registered twice, under names spelled slightly differently."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.book import LoanBook
from loanlens.operators.graph import connected_components
from loanlens.session import cut_lineage

LETTERS_AN_EDIT = 4  # a name may differ by one edit for so many letters


@F.pandas_udf(T.StringType())
def _without_accents(names: pd.Series) -> pd.Series:
    return names.map(lambda name: "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.combining(c)), na_action="ignore")


def plain_name(name: Column) -> Column:
    """A name in lower case, without accents, and with one space for each run of other signs."""
    return F.trim(F.regexp_replace(F.lower(_without_accents(name)), r"[^\p{L}\p{N}]+", " "))


def name_links(names: DataFrame, edits: int) -> DataFrame:
    """``src, dst``: pairs of ``node`` whose ``plain`` names are at most ``edits`` single-letter
    edits apart, and one for every ``LETTERS_AN_EDIT`` letters of the shorter name.

    An edit changes at most two of a name's letter pairs. So names that are k edits apart share
    one of their 2k + 1 rarest pairs, and only names that share one are compared."""
    allowed = F.least(F.lit(edits), F.floor(F.length("plain") / LETTERS_AN_EDIT))
    pairs = F.transform(F.sequence(F.lit(1), F.length("plain") - 1), lambda i: F.substring(F.col("plain"), i, F.lit(2)))
    listed = cut_lineage(names.withColumn("allowed", allowed.cast("int")).where("allowed > 0").select(
        "*", F.explode(F.array_distinct(pairs)).alias("pair")))
    counts = listed.groupBy("pair").agg(F.count("*").alias("held"))
    rare = listed.join(counts, "pair").groupBy("node", "plain", "allowed").agg(
        F.array_sort(F.collect_list(F.struct("held", "pair"))).alias("pairs")).select(
        "node", "plain", "allowed", F.explode(F.slice("pairs", F.lit(1), 2 * F.col("allowed") + 1)["pair"]).alias("pair"))
    rare = cut_lineage(rare)
    other = rare.select("pair", *[F.col(c).alias(f"other_{c}") for c in ("node", "plain", "allowed")])
    most = F.least("allowed", "other_allowed")
    near = rare.join(other, "pair").where(
        (F.col("node") < F.col("other_node")) & (F.abs(F.length("plain") - F.length("other_plain")) <= most)
        & (F.levenshtein("plain", "other_plain") <= most)).select(F.col("node").alias("src"), F.col("other_node").alias("dst")).distinct()
    return near.union(near.select("dst", "src"))


def merchant_name_matches(book: LoanBook, edits: int = 1) -> DataFrame:
    """``merchant_id, merchant_name, same_as, merchants`` for merchants whose name is like that of
    another one: equal but for case, accents, spaces and signs, or up to ``edits`` letters apart.

    ``same_as`` is the smallest merchant id among names that are linked in this way, and
    ``merchants`` how many they are. Equal names count as one, so a name that very many
    merchants share is compared once."""
    plain = cut_lineage(book.organizations.where(F.col("id").isNotNull() & F.col("name").isNotNull()).select(
        F.col("id").alias("merchant_id"), F.col("name").alias("merchant_name"), plain_name(F.col("name")).alias("plain")).where("plain <> ''"))
    names = plain.groupBy("plain").agg(F.min("merchant_id").alias("node"))
    groups = connected_components(name_links(names, edits))
    labelled = names.join(groups, "node", "left").select("plain", F.coalesce("label", "node").alias("same_as"))
    matched = cut_lineage(plain.join(labelled, "plain"))
    sizes = matched.groupBy("same_as").agg(F.count("*").alias("merchants")).where("merchants > 1")
    return matched.join(sizes, "same_as").select("merchant_id", "merchant_name", "same_as", "merchants")
