"""The accounts as they stood on any day, from the log of their changes.

Each version of an account is valid from its own time until that of the next version. The log
may hold versions weeks late or twice; what counts is the time at which a version was made.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens import schemas
from loanlens.book import LoanBook
from loanlens.functions.expressions import lit_date, month_start

DETAILS = [c for c in schemas.ACCOUNTS.names if c != "id"]
OPEN = dt.date(9999, 12, 1)  # the partition of versions that are still valid


def versions(changes: DataFrame) -> DataFrame:
    """``id, valid_from, valid_to`` and the account's other columns for each distinct id and
    time in ``changes``; of several log rows for one, that with the largest change_id counts.

    Versions are put in order within a month, and only the first time of each month is
    compared across months. So an account with very many changes is spread over tasks."""
    dated = changes.where(F.col("id").isNotNull() & F.col("modified_when").isNotNull()).withColumn("month", month_start("modified_when"))
    in_month = Window.partitionBy("id", "month")
    before = F.lag("modified_when").over(in_month.orderBy("modified_when", F.desc("change_id")))
    single = dated.withColumn("before", before).where(F.col("before").isNull() | (F.col("before") < F.col("modified_when")))
    following = F.lead("modified_when").over(in_month.orderBy("modified_when"))

    months = dated.groupBy("id", "month").agg(F.min("modified_when").alias("first"))
    months = months.select("id", "month", F.lead("first").over(Window.partitionBy("id").orderBy("month")).alias("next_month"))
    return single.withColumn("following", following).join(months, ["id", "month"]).select(
        "id", F.col("modified_when").alias("valid_from"), F.coalesce("following", "next_month").alias("valid_to"), *DETAILS)


def account_history(changes: DataFrame, out: str) -> DataFrame:
    """Store every version of each account under ``out/history`` and return them.

    The table is partitioned by the month in which a version ended, so a day's accounts are
    found without reading the versions that were over by then. Log rows without an id or a
    time can't be placed and are stored under ``out/quarantine``. A rerun replaces both."""
    changes.where(F.col("id").isNull() | F.col("modified_when").isNull()).write.mode("overwrite").parquet(
        os.path.join(out, "quarantine"))
    ended = F.coalesce(month_start("valid_to"), lit_date(OPEN))
    stored = versions(changes).withColumn("ended", ended)
    path = os.path.join(out, "history")
    stored.hint("rebalance", "ended").write.mode("overwrite").partitionBy("ended").parquet(path)
    return changes.sparkSession.read.schema(stored.schema).parquet(path).drop("ended")


def accounts_as_of(history: DataFrame, day: dt.date) -> DataFrame:
    """The accounts as they stood when ``day`` ended, with the columns of the accounts table.
    ``history`` is what ``account_history`` returns."""
    end = F.lit((day + dt.timedelta(days=1)).isoformat()).cast("timestamp_ntz")
    return history.where((F.col("valid_from") < end) & (F.col("valid_to").isNull() | (F.col("valid_to") >= end))).select(
        schemas.ACCOUNTS.names)


def stored_accounts_as_of(changes: DataFrame, out: str, day: dt.date = dt.date(2023, 3, 31)) -> DataFrame:
    """The accounts as they stood when ``day`` ended, read from the history stored under
    ``out``; the partitions of versions that had ended by then are skipped."""
    account_history(changes, out)
    stored = changes.sparkSession.read.parquet(os.path.join(out, "history"))
    return accounts_as_of(stored.where(F.col("ended") >= lit_date(day.replace(day=1))), day)


def book_as_of(book: LoanBook, history: DataFrame, day: dt.date) -> LoanBook:
    """The loan book with its accounts as they stood when ``day`` ended, for any report."""
    return replace(book, accounts=accounts_as_of(history, day), loan_rows=None)


ACCOUNT_HISTORY_SQL = f"""
SELECT id, modified_when AS valid_from, lead(modified_when) OVER (PARTITION BY id ORDER BY modified_when) AS valid_to,
       {", ".join(DETAILS)}
FROM (SELECT *, row_number() OVER (PARTITION BY id, modified_when ORDER BY change_id DESC) AS place FROM account_changes
      WHERE id IS NOT NULL AND modified_when IS NOT NULL)
WHERE place = 1
"""

ACCOUNTS_AS_OF_SQL = f"""
SELECT {", ".join(schemas.ACCOUNTS.names)}
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified_when DESC, change_id DESC) AS place FROM account_changes
      WHERE id IS NOT NULL AND modified_when < TIMESTAMP '2023-04-01')
WHERE place = 1
"""
