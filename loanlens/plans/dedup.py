"""Deduplicating the fact tables into keyed tables, one row per id.

An id is clean when it is non-null and all its rows are identical; its single version
goes to the keyed table. Rows of null or conflicting ids go to quarantine unchanged,
tagged with their table name. Merging into an existing keyed table inserts ids it does
not hold yet and takes out those that have become conflicting, so an id is never in both
places. Rerunning on the same input, or merging it again, changes nothing.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens import schemas
from loanlens.book import LoanBook
from loanlens.session import cut_lineage, table_exists


def split_repeats(df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(single, others, conflicting)``: the rows whose id occurs once; the distinct rows of
    all other ids, null among them, with their number of ``copies``; and the ``id`` of those
    that differing rows share.

    Repeated ids are found from the ids alone, so only their rows are shuffled whole. Distinct
    rows are formed first, which spreads an id that very many rows hold."""
    ids = df.where("id IS NOT NULL").groupBy(F.col("id").alias("repeated_id")).count()
    repeated = cut_lineage(ids.where("count > 1").select("repeated_id"))
    single = df.where("id IS NOT NULL").join(repeated, F.col("id") == F.col("repeated_id"), "left_anti")
    others = df.join(repeated, F.col("id") == F.col("repeated_id"), "left").where("id IS NULL OR repeated_id IS NOT NULL")
    others = cut_lineage(others.groupBy(df.columns).agg(F.count("*").alias("copies")))
    conflicting = cut_lineage(others.where("id IS NOT NULL").groupBy("id").count().where("count > 1").select("id"))
    return single, others, conflicting


def merge_by_id(spark: SparkSession, new: DataFrame, conflicting: DataFrame, path: str) -> DataFrame:
    """Insert rows of ``new`` whose id the keyed table at ``path`` does not hold, and take
    out its rows with an id in ``conflicting``. The
    merged result is checkpointed before the table is replaced, so the write never
    reads the files it overwrites. Ids are compared without their rows, so a rerun, which
    brings few new ones, shuffles no table whole."""
    if table_exists(spark, path):
        current = spark.read.schema(new.schema).parquet(path).join(conflicting.select("id"), "id", "left_anti").select(new.columns)
        missing = cut_lineage(new.select("id").join(current.select("id"), "id", "left_anti"))
        merged = cut_lineage(current.unionByName(new.join(missing, "id", "left_semi").select(new.columns)))
    else:
        merged = new
    merged.write.mode("overwrite").parquet(path)
    return spark.read.schema(new.schema).parquet(path)


def dedup_loan_book(book: LoanBook, out: str) -> DataFrame:
    """Write keyed and quarantine tables for accounts, billings, payments and
    receipts; return ``table_name, rows_in, ids_kept, ids_conflicting,
    rows_quarantined``."""
    spark = book.accounts.sparkSession
    frames = []
    for name in schemas.FACT_TABLES:
        df = book.table(name)
        single, others, conflicting = split_repeats(df)
        keyed = single.unionByName(
            others.where("id IS NOT NULL").join(conflicting, "id", "left_anti").select(df.columns))
        merge_by_id(spark, keyed, conflicting, os.path.join(out, "keyed", name))
        qpath = os.path.join(out, "quarantine", name)
        quarantined = others.where("id IS NULL").unionByName(others.join(conflicting, "id", "left_semi"))
        quarantined.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(
            F.lit(name).alias("table_name"), *df.columns).write.mode("overwrite").parquet(qpath)
        frames.append(spark.range(1).select(
            F.lit(name).alias("table_name"),
            df.agg(F.count(F.lit(1))).scalar().alias("rows_in"),
            keyed.agg(F.count(F.lit(1))).scalar().alias("ids_kept"),
            conflicting.agg(F.count(F.lit(1))).scalar().alias("ids_conflicting"),
            spark.read.schema(df.schema).parquet(qpath).agg(F.count(F.lit(1))).scalar().alias("rows_quarantined"),
        ))
    return reduce(lambda a, b: a.unionByName(b), frames)
