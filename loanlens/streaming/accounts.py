"""The current accounts, and sales per merchant, kept up to date from the log of account changes.

A batch is applied in steps that can be repeated: first the changes that count are stored, with
the version that each one replaces, then the tables are brought up to date from them. A batch
that runs again after a stop finds its stored changes and does not count them twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens import schemas
from loanlens.functions.expressions import month_start
from loanlens.session import cut_lineage, table_exists
from loanlens.streaming.jobs import read_landing, run_stream

VERSION = schemas.ACCOUNT_CHANGES.names
# Ids are dealt to files in ranges: most changes concern recent accounts, so a batch rewrites
# few of the ranges, however many there are.
IDS_A_RANGE = 1 << 18
CURRENT = T.StructType([*schemas.ACCOUNT_CHANGES.fields, T.StructField("id_range", T.LongType())])
SALES = "merchant_id long, month date, loans long, priced long, sales long"


def newest(changes: DataFrame) -> DataFrame:
    """Each account's version with the latest ``modified_when``, the largest ``change_id`` if
    there are several; one without a time is older than all others."""
    order = F.struct("modified_when", "change_id")
    return changes.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max_by(F.struct(*VERSION), order).alias("version")).select("version.*")


def apply_changes(batch: DataFrame, batch_id: int, out: str) -> DataFrame:
    """Bring ``out/accounts`` up to date with a batch of the log. Returns the versions that
    became current, each with the ``old`` one (null for a new account)."""
    spark, accounts = batch.sparkSession, os.path.join(out, "accounts")
    path = os.path.join(out, "changes", f"batch={batch_id}")
    id_range = F.floor(F.col("id") / IDS_A_RANGE).alias("id_range")
    if not table_exists(spark, accounts):
        spark.createDataFrame([], CURRENT).write.partitionBy("id_range").parquet(accounts)
    current = spark.read.schema(CURRENT).parquet(accounts)
    if not table_exists(spark, os.path.join(path, "_SUCCESS")):
        arrived = cut_lineage(newest(batch.select(VERSION)).select("*", id_range))
        ranges = [r["id_range"] for r in arrived.select("id_range").distinct().collect()]
        old = current.where(F.col("id_range").isin(ranges)).select(F.col("id").alias("old_id"), F.struct(*VERSION).alias("old"))
        order = lambda of: F.struct(F.col(of + "modified_when"), F.col(of + "change_id"))
        arrived.join(old, F.col("id") == F.col("old_id"), "left").drop("old_id").where(
            F.col("old").isNull() | (order("") > order("old."))).write.mode("overwrite").parquet(path)
    changed = spark.read.parquet(path)
    ranges = [r["id_range"] for r in changed.select("id_range").distinct().collect()]
    if ranges:
        new = changed.drop("old")
        kept = current.where(F.col("id_range").isin(ranges)).join(new.select("id"), "id", "left_anti")
        merged = cut_lineage(kept.select(new.columns).union(new))
        merged.hint("rebalance", "id_range").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "id_range").parquet(accounts)
    return changed


def account_upsert_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply the log of account changes to a table of current accounts, one row per id, the
    newest version winning: the one made last, however late it was logged. The result doesn't
    depend on how the log falls into batches."""
    log = read_landing(spark, "account_changes", source, max_files_per_trigger)
    run_stream(log.writeStream.foreachBatch(lambda batch, number: apply_changes(batch, number, out)), checkpoint)
    return spark.read.schema(CURRENT).parquet(os.path.join(out, "accounts")).select(schemas.ACCOUNTS.names)


def merchant_sales_stream(spark: SparkSession, source: str, billings: DataFrame, out: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """``merchant_id, month, loans, sales`` by month of sale, kept current from the log of
    account changes.

    A batch only looks at its own changes: each new version adds its loan, and the version that
    it replaces is taken back. So a loan that moves to another merchant or billing leaves its
    old row, and a row without loans goes. A null merchant or month is a row of its own."""
    prices = billings.select(F.col("id").alias("b_id"), month_start("created_when").alias("month"), "price_unlock")

    def apply(batch: DataFrame, number: int) -> None:
        changed = apply_changes(batch, number, out)
        loan = lambda of, sign: changed.where("old IS NOT NULL" if of else "true").select(
            F.col(of + "organization_id").alias("merchant_id"), F.col(of + "billing_id").alias("billing_id"), F.lit(sign).alias("sign"))
        signed = loan("", 1).union(loan("old.", -1)).join(prices, F.col("billing_id") == F.col("b_id"))
        priced = F.when(F.col("price_unlock").isNotNull(), F.col("sign")).otherwise(0)
        sales = signed.select("merchant_id", "month", F.col("sign").cast("long").alias("loans"), priced.cast("long").alias("priced"),
                              (F.col("sign") * F.coalesce("price_unlock", F.lit(0))).cast("long").alias("sales"))
        if number:
            sales = spark.read.schema(SALES).parquet(os.path.join(out, "sales", f"batch={number - 1}")).union(sales)
        sums = [F.sum(c).alias(c) for c in ("loans", "priced", "sales")]
        sales.groupBy("merchant_id", "month").agg(*sums).where("loans > 0").write.mode("overwrite").parquet(
            os.path.join(out, "sales", f"batch={number}"))

    log = read_landing(spark, "account_changes", source, max_files_per_trigger)
    run_stream(log.writeStream.foreachBatch(apply), checkpoint)
    stored = spark.read.schema(SALES + ", batch long").parquet(os.path.join(out, "sales"))
    last = F.col("batch") == stored.agg(F.max("batch")).scalar()
    return stored.where(last).select("merchant_id", "month", "loans", F.when(F.col("priced") > 0, F.col("sales")).alias("sales"))


ACCOUNT_UPSERT_STREAM_SQL = f"""
SELECT {", ".join(schemas.ACCOUNTS.names)}
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified_when DESC NULLS LAST, change_id DESC) AS place
      FROM account_changes WHERE id IS NOT NULL)
WHERE place = 1
"""

MERCHANT_SALES_STREAM_SQL = f"""
SELECT a.organization_id AS merchant_id, CAST(date_trunc('month', b.created_when) AS DATE) AS month,
       count(*) AS loans, CAST(sum(b.price_unlock) AS BIGINT) AS sales
FROM ({ACCOUNT_UPSERT_STREAM_SQL}) a JOIN billings b ON a.billing_id = b.id GROUP BY 1, 2
"""
