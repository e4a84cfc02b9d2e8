"""The streaming jobs over a folder of tables: each reads the files of its table that it has
not seen yet, all in one batch, and returns the stored result."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loanlens.book import LoanBook, read_table
from loanlens.session import run_path
from loanlens.streaming import accounts, alerts, jobs


def _run(spark: SparkSession, folder: str, table: str, job: Callable[..., DataFrame], *book: LoanBook | DataFrame) -> DataFrame:
    base = run_path(spark, job.__name__)
    # A pattern, since Spark only streams a plain path if it is a folder.
    return job(spark, f"{folder}/{table}.parquet*", *book, os.path.join(base, "out"), os.path.join(base, "checkpoint"))


def stream_receipts_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "receipts", jobs.stream_receipts_ingest)


def stream_distinct_payments(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "payments", jobs.stream_distinct_payments)


def stream_monthly_collections(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "payments", jobs.stream_monthly_collections, LoanBook.from_parquet(spark, folder))


def stream_payment_timeliness(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "payments", jobs.stream_payment_timeliness, LoanBook.from_parquet(spark, folder))


def daily_collections_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "payments", jobs.daily_collections_stream, LoanBook.from_parquet(spark, folder))


def late_receipts_watermark(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "receipt_deliveries", jobs.late_receipts_watermark)


def account_upsert_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "account_changes", accounts.account_upsert_stream)


def merchant_sales_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "account_changes", accounts.merchant_sales_stream, read_table(spark, folder, "billings"))


def missed_installment_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "receipt_deliveries", alerts.missed_installment_alerts, LoanBook.from_parquet(spark, folder))


# What the streams must hold once the whole table has been read, over the same
# tables as views.
STREAM_RECEIPTS_INGEST_SQL = """
SELECT id, CASE WHEN trim(currency, ' ') = '' THEN NULL ELSE currency END AS currency, effective_when,
       CASE WHEN trim(type, ' ') = '' THEN NULL ELSE type END AS type, amount
FROM receipts
"""

STREAM_DISTINCT_PAYMENTS_SQL = "SELECT DISTINCT * FROM payments"

DAILY_COLLECTIONS_STREAM_SQL = """
SELECT CAST(r.effective_when AS DATE) AS day,
       CAST(sum(CASE WHEN r.currency = 'USD' AND year(r.effective_when) = 2022 THEN r.amount * 100
                     WHEN r.currency = 'USD' AND year(r.effective_when) = 2023 THEN r.amount * 110
                     ELSE r.amount END) AS BIGINT) AS collected,
       CAST(count(*) AS BIGINT) AS payments
FROM payments p JOIN accounts a ON p.account_id = a.id JOIN receipts r ON p.receipt_id = r.id
WHERE r.amount >= 0 AND year(r.effective_when) IN (2022, 2023)
GROUP BY 1
"""
