"""Streaming ingest, deduplication, running collections, timeliness labels and closing
days after a lateness allowance.

Static tables (accounts, receipts, billings) are joined to each micro-batch as plain
DataFrames (stream-static joins). Sinks are exactly-once: the Parquet file sink keeps
a commit log beside the data, and aggregates are kept in the state store and rewritten in
full per batch.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens import schemas
from loanlens.book import LoanBook, account_copies, payment_receipts
from loanlens.functions.expressions import base_amount, in_fiscal_years, month_name, month_start, valid_amount
from loanlens.operators.kpis import payment_timeliness
from loanlens.policy import DEFAULT_POLICY, Policy
from loanlens.sources.store import clean_blanks


def read_landing(spark: SparkSession, table: str, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a landing folder of Parquet files of ``table`` with its declared schema. All
    waiting files make one batch unless ``max_files_per_trigger`` limits them."""
    reader = spark.readStream.schema((schemas.SCHEMAS | schemas.LOGS)[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_stream(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _stream_book(book: LoanBook, payments: DataFrame) -> LoanBook:
    tables = book.tables()
    tables["payments"] = payments
    return LoanBook.from_tables(tables)


def stream_receipts_ingest(spark: SparkSession, source: str, out: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest landed receipts into a typed table partitioned by receipt month; blank
    text becomes null, every row is kept. Returns the stored table."""
    s = read_landing(spark, "receipts", source, max_files_per_trigger)
    typed = clean_blanks(s, schemas.RECEIPTS).withColumn(
        "receipt_month", F.coalesce(F.date_format("effective_when", "yyyy-MM"), F.lit("none")))
    run_stream(typed.writeStream.format("parquet").partitionBy("receipt_month").outputMode("append").option("path", out),
         checkpoint)
    return spark.read.parquet(out).select(*schemas.RECEIPTS.names)


def stream_distinct_payments(spark: SparkSession, source: str, out: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Store each distinct payments row once (all seven columns equal, nulls equal).
    The seen rows live in the state store, hash-partitioned on the whole row."""
    s = read_landing(spark, "payments", source, max_files_per_trigger).select(*schemas.PAYMENTS.names)
    d = s.dropDuplicates(schemas.PAYMENTS.names)
    run_stream(d.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)
    return spark.read.parquet(out).select(*schemas.PAYMENTS.names)


def _clean_payment_rows(book: LoanBook, policy: Policy) -> DataFrame:
    """Row-level clean payments of a (streaming) payments frame: stream-static joins
    with receipts and with the accounts copy count, then one aggregate downstream."""
    pr = payment_receipts(book, valid_amount("amount") & in_fiscal_years("effective_when", policy), policy)
    return pr.join(account_copies(book), "account_id")


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def stream_monthly_collections(spark: SparkSession, source: str, book: LoanBook, out: str, checkpoint: str,
                               max_files_per_trigger: int | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Keep monthly collections current while payments stream in. The running sums
    per month live in the state store (complete mode), so a payment for an old month
    still lands in its month; the stored table is replaced after every batch."""
    s = read_landing(spark, "payments", source, max_files_per_trigger).select(*schemas.PAYMENTS.names)
    rows = _clean_payment_rows(_stream_book(book, s), policy)
    agg = rows.groupBy(month_start("effective_when").alias("month")).agg(
        F.sum(F.col("base_amount") * F.col("copies")).alias("monthly_collection"))
    run_stream(agg.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(out)), checkpoint)
    return spark.read.parquet(out).orderBy("month").select(
        F.year("month").alias("collection_year"), month_name("month").alias("collection_month"),
        "monthly_collection")


def daily_collections_stream(spark: SparkSession, source: str, book: LoanBook, out: str, checkpoint: str,
                             max_files_per_trigger: int | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Running daily clean collections by receipt date (``day, collected,
    payments``); late arrivals update their own day."""
    s = read_landing(spark, "payments", source, max_files_per_trigger).select(*schemas.PAYMENTS.names)
    rows = _clean_payment_rows(_stream_book(book, s), policy)
    agg = rows.groupBy(F.to_date("effective_when").alias("day")).agg(
        F.sum(F.col("base_amount") * F.col("copies")).alias("collected"), F.sum("copies").alias("payments"))
    run_stream(agg.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(out)), checkpoint)
    return spark.read.parquet(out).select("day", "collected", "payments")


def stream_payment_timeliness(spark: SparkSession, source: str, book: LoanBook, out: str, checkpoint: str,
                              max_files_per_trigger: int | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Label streamed payments On time or Late exactly as the batch timeliness job
    does and append the labelled rows to a stored table."""
    s = read_landing(spark, "payments", source, max_files_per_trigger).select(*schemas.PAYMENTS.names)
    labelled = payment_timeliness(_stream_book(book, s), policy)
    run_stream(labelled.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)
    return spark.read.parquet(out).select(
        "account_id", "first_installment_amount", "first_payment_date", "first_payment_status")


# --- closing days after a lateness allowance ---------------------------------------------

ARRIVALS = "delivery_id long, receipt_id long, received_when timestamp_ntz, event_time timestamp_ntz, day date, base_amount long"


def judged_receipts(spark: SparkSession, out: str, allowance: dt.timedelta = dt.timedelta(days=3)) -> DataFrame:
    """The receipts that ``late_receipts_watermark`` stored under ``out``, with ``closing`` (the
    delivery that closed the receipt's day, or null) and ``late`` (whether the receipt came after it)."""
    receipts = spark.read.schema(ARRIVALS).parquet(os.path.join(out, "receipts"))
    # A receipt dated after its own arrival must not close days that are still to come.
    mark = F.least("event_time", "received_when") - F.lit(allowance)
    marks = receipts.groupBy(F.date_sub(F.to_date(mark), 1).alias("through")).agg(F.min("delivery_id").alias("delivery"))
    days = receipts.select("day").distinct()
    closings = days.join(F.broadcast(marks), F.col("through") >= F.col("day"), "left").groupBy("day").agg(
        F.min("delivery").alias("closing"))
    return receipts.join(F.broadcast(closings), "day").withColumn(
        "late", F.coalesce(F.col("delivery_id") > F.col("closing"), F.lit(False)))


def late_receipts_watermark(spark: SparkSession, source: str, out: str, checkpoint: str,
                            allowance: dt.timedelta = dt.timedelta(days=3), max_files_per_trigger: int | None = None,
                            policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Daily receipt collections that close ``allowance`` after the day ends: ``day, status,
    collected, payments``.

    Deliveries of receipts (valid amount, fiscal-year date, base currency) stream into a
    table. The watermark at a delivery is the latest receipt time that had arrived by then,
    minus the allowance; a day closes with the delivery whose watermark passes its end. What
    arrived until then is the day's ``closed`` row, or its ``open`` row if it hasn't closed.
    Receipts that arrived later make up its ``late`` row, and ``judged_receipts`` has them one
    by one. Deliveries are numbered in order of arrival, so the result depends on when
    receipts arrived, and not on how the files with them fall into batches."""
    s = read_landing(spark, "receipt_deliveries", source, max_files_per_trigger)
    r = s.where(valid_amount("amount") & in_fiscal_years("effective_when", policy)).select(
        "delivery_id", "receipt_id", "received_when", F.col("effective_when").alias("event_time"),
        F.to_date("effective_when").alias("day"),
        base_amount("amount", "currency", "effective_when", policy).cast("long").alias("base_amount"))
    run_stream(r.writeStream.format("parquet").outputMode("append").option("path", os.path.join(out, "receipts")), checkpoint)
    status = F.when(F.col("late"), "late").when(F.col("closing").isNotNull(), "closed").otherwise("open")
    return judged_receipts(spark, out, allowance).groupBy("day", status.alias("status")).agg(
        F.sum("base_amount").alias("collected"), F.count(F.lit(1)).alias("payments"))
