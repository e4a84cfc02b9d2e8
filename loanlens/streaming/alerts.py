"""Alerts for the collections team: loans with an installment whose due day has ended unpaid."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.book import LoanBook, payment_receipts
from loanlens.functions.expressions import base_sql, in_fiscal_years, lit_date, valid_amount
from loanlens.operators.terms import installment_rows, schedule_sql
from loanlens.policy import DEFAULT_POLICY, Policy
from loanlens.session import cut_lineage, table_exists
from loanlens.streaming.jobs import read_landing, run_stream

ALERTS = "account_id long, installment int, due_date date, short_by long"


def short_installments(due: DataFrame, money: DataFrame) -> DataFrame:
    """The rows of ``due`` that an account's ``money`` (``account_id, day, paid``) by their due
    day does not cover, with the amount ``short_by``. An account has one entry a day at most, so
    its days fit into an array that meets the installments many-to-one."""
    days = money.groupBy("account_id", "day").agg(F.sum("paid").alias("paid")).groupBy(F.col("account_id").alias("payer")).agg(
        F.collect_list(F.struct("day", "paid")).alias("days"))
    by_then = F.filter("days", lambda x: x["day"] <= F.col("due_date"))
    paid = F.aggregate(by_then, F.lit(0).cast("long"), lambda total, x: total + x["paid"])
    short = F.col("total") - F.coalesce(paid, F.lit(0))
    return due.join(days, F.col("account_id") == F.col("payer"), "left").withColumn("short_by", short).where(
        "short_by > 0").select("account_id", "installment", "due_date", "short_by")


def missed_installment_alerts(spark: SparkSession, source: str, book: LoanBook, out: str, checkpoint: str,
                              first_day: dt.date = dt.date(2023, 5, 1), last_day: dt.date = dt.date(2023, 8, 31),
                              max_files_per_trigger: int | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``account_id, installment, due_date, short_by`` for each installment due from ``first_day``
    to ``last_day`` that was not covered when its due day ended. The log of deliveries must
    begin with ``first_day``, and hold all of ``last_day`` when the job runs.

    Payments other than down payments cover an account's installments from the first one on.
    Money dated before ``first_day`` counts from the start; later money counts from the day on
    which its receipt first arrived. A due day is over once a delivery of a later day arrives,
    or all of the log has been read. Its alerts are raised then, once; money that comes
    afterwards doesn't withdraw them. The days that are done are recorded with the progress of
    the stream, and each day's alerts are a partition of their own, so a batch that runs again
    after a stop writes the same ones."""
    due = cut_lineage(installment_rows(book, policy).where(F.col("due_date").between(lit_date(first_day), lit_date(last_day))).select(
        "account_id", "installment", "due_date", "total"))
    payments = payment_receipts(book, valid_amount("amount") & in_fiscal_years("effective_when", policy), policy).where(
        F.col("account_id").isNotNull() & ~F.coalesce("is_down_payment", F.lit(False)))
    early = F.col("effective_when") < F.lit(first_day.isoformat()).cast("timestamp_ntz")
    money = cut_lineage(payments.groupBy("account_id", F.when(~early, F.col("receipt_id")).alias("receipt_id")).agg(F.sum("base_amount").alias("paid")))
    at_start = money.where("receipt_id IS NULL").select("account_id", lit_date(first_day - dt.timedelta(days=1)).alias("day"), "paid")
    arrivals, alerts, done = (os.path.join(out, name) for name in ("arrivals", "alerts", "done"))
    if not table_exists(spark, done):
        spark.createDataFrame([(first_day - dt.timedelta(days=1),)], "day date").write.parquet(done)

    def close(until: dt.date, batches: int) -> None:
        """Raise the alerts of all due days up to ``until`` that are not done, with what the
        first ``batches`` batches delivered."""
        last = spark.read.schema("day date").parquet(done).agg(F.max("day")).first()[0]
        if last >= until:
            return
        first = spark.read.schema("receipt_id long, day date, batch long").parquet(arrivals).where(F.col("batch") < batches).groupBy(
            "receipt_id").agg(F.min("day").alias("day")).where(F.col("day") <= lit_date(until))
        later = money.join(first, "receipt_id").select("account_id", "day", "paid")
        ended = due.where((F.col("due_date") > lit_date(last)) & (F.col("due_date") <= lit_date(until)))
        short_installments(ended, at_start.union(later)).hint("rebalance", "due_date").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("due_date").parquet(alerts)
        spark.createDataFrame([(until,)], "day date").write.mode("append").parquet(done)

    def apply(batch: DataFrame, number: int) -> None:
        received = batch.where(F.col("received_when").isNotNull() & F.col("receipt_id").isNotNull())
        received.groupBy("receipt_id").agg(F.min(F.to_date("received_when")).alias("day")).write.mode("overwrite").parquet(
            os.path.join(arrivals, f"batch={number}"))
        today = received.agg(F.max(F.to_date("received_when"))).first()[0]
        if today:
            close(min(today - dt.timedelta(days=1), last_day), number + 1)

    log = read_landing(spark, "receipt_deliveries", source, max_files_per_trigger)
    run_stream(log.writeStream.foreachBatch(apply), checkpoint)
    close(last_day, 1 << 62)
    return spark.read.schema(ALERTS).parquet(alerts).select("account_id", "installment", "due_date", "short_by")


MISSED_INSTALLMENT_ALERTS_SQL = f"""
WITH s AS ({schedule_sql("CASE WHEN i < n THEN i * fi ELSE due END AS total")}),
first AS (SELECT receipt_id, min(received_when) AS received FROM receipt_deliveries GROUP BY 1),
money AS (
  SELECT p.account_id, {base_sql('r.amount', 'r.currency', 'r.effective_when')} AS paid,
         CASE WHEN r.effective_when < TIMESTAMP '2023-05-01' THEN DATE '2023-04-30' ELSE CAST(f.received AS DATE) END AS day
  FROM payments p JOIN receipts r ON p.receipt_id = r.id LEFT JOIN first f ON r.id = f.receipt_id
  WHERE r.amount >= 0 AND year(r.effective_when) IN (2022, 2023) AND NOT coalesce(p.is_down_payment, false)),
daily AS (SELECT account_id, day, sum(paid) AS paid FROM money WHERE day IS NOT NULL GROUP BY 1, 2),
owed AS (SELECT row_number() OVER () AS place, * FROM s WHERE due_date BETWEEN DATE '2023-05-01' AND DATE '2023-08-31')
SELECT o.account_id, o.installment, o.due_date, CAST(o.total - coalesce(sum(d.paid), 0) AS BIGINT) AS short_by
FROM owed o LEFT JOIN daily d ON o.account_id = d.account_id AND d.day <= o.due_date
GROUP BY o.place, o.account_id, o.installment, o.due_date, o.total HAVING o.total > coalesce(sum(d.paid), 0)
"""
