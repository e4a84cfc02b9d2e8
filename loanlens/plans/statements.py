"""Monthly statements for merchants: what they sold, what was collected, and the balance."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.book import LoanBook, clean_amounts, loans
from loanlens.functions.expressions import base_sql, lit_date, month_start
from loanlens.policy import DEFAULT_POLICY, Policy


def statement_rows(book: LoanBook, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``merchant_id, merchant_name, month, opening, sold, collected, closing`` without gaps from
    each merchant's first month with a sale or payment to the month of ``as_of``. Loans and
    payments are summed per merchant and month before balances are carried forward."""
    zero = F.lit(0).cast("long")
    sold = loans(book, "organization_id", billing_cols=("price_unlock", "created_when")).where(
        F.to_date("billing_created") <= lit_date(as_of)).select(
        "organization_id", month_start("billing_created").alias("month"), F.coalesce("price_unlock", zero).alias("sold"), zero.alias("collected"))
    paid = clean_amounts(book, policy).where(F.col("effective_date") <= lit_date(as_of)).groupBy(
        "account_id", F.trunc("effective_date", "month").alias("month")).agg(F.sum("paid").alias("collected"))
    owners = book.accounts.select(F.col("id").alias("account_id"), "organization_id")
    collected = owners.join(paid, "account_id").select("organization_id", "month", zero.alias("sold"), "collected")
    months = sold.union(collected).groupBy(F.col("organization_id").alias("merchant_id"), "month").agg(
        F.sum("sold").alias("sold"), F.sum("collected").alias("collected"))

    # A merchant has one row a month here. Each is repeated, without movements, up to the next.
    by_month = Window.partitionBy("merchant_id").orderBy("month")
    next_month = F.coalesce(F.lead("month").over(by_month), F.add_months(F.trunc(lit_date(as_of), "month"), 1))
    closing = F.sum(F.col("sold") - F.col("collected")).over(by_month)
    filled = months.select("*", closing.alias("closing"), next_month.alias("next_month")).select(
        "merchant_id", "sold", "collected", "closing",
        F.posexplode(F.sequence("month", F.add_months("next_month", -1), F.expr("INTERVAL 1 MONTH"))).alias("later", "month"))
    moved = lambda c: F.when(F.col("later") == 0, F.col(c)).otherwise(0)
    names = book.organizations.select(F.col("id").alias("merchant_id"), F.col("name").alias("merchant_name"))
    return filled.join(names, "merchant_id", "left").select(
        "merchant_id", "merchant_name", "month", (F.col("closing") - moved("sold") + moved("collected")).alias("opening"),
        moved("sold").alias("sold"), moved("collected").alias("collected"), "closing")


def merchant_statements(book: LoanBook, out: str, as_of: dt.date | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Write the statements as of a day and return them (see :func:`statement_rows`).

    Each merchant's rows lie in a folder of their own, ``as_of=<day>/merchant=<id>``, which can
    be handed out alone. A rerun for the same day replaces that day's statements."""
    as_of = as_of or policy.as_of
    path = os.path.join(out, f"as_of={as_of.isoformat()}")
    rows = statement_rows(book, as_of, policy).withColumn("merchant", F.col("merchant_id"))
    rows.hint("rebalance", "merchant").write.mode("overwrite").partitionBy("merchant").parquet(path)
    return book.accounts.sparkSession.read.schema(rows.schema).parquet(path).drop("merchant")


MERCHANT_STATEMENTS_SQL = f"""
WITH moves AS (
  SELECT a.organization_id AS m, CAST(date_trunc('month', b.created_when) AS DATE) AS month, coalesce(b.price_unlock, 0) AS sold, 0 AS collected
  FROM accounts a JOIN billings b ON a.billing_id = b.id WHERE CAST(b.created_when AS DATE) <= DATE '2023-08-31'
  UNION ALL
  SELECT a.organization_id, CAST(date_trunc('month', r.effective_when) AS DATE), 0,
         {base_sql('r.amount', 'r.currency', 'r.effective_when')}
  FROM payments p JOIN receipts r ON p.receipt_id = r.id JOIN accounts a ON p.account_id = a.id
  WHERE r.amount >= 0 AND year(r.effective_when) IN (2022, 2023) AND CAST(r.effective_when AS DATE) <= DATE '2023-08-31'),
months AS (SELECT m, CAST(unnest(generate_series(CAST(min(month) AS TIMESTAMP), TIMESTAMP '2023-08-01', INTERVAL 1 MONTH)) AS DATE) AS month
           FROM moves GROUP BY m),
x AS (SELECT months.m, months.month, coalesce(sum(v.sold), 0) AS sold, coalesce(sum(v.collected), 0) AS collected
      FROM months LEFT JOIN moves v ON v.m IS NOT DISTINCT FROM months.m AND v.month = months.month GROUP BY 1, 2),
y AS (SELECT *, sum(sold - collected) OVER (PARTITION BY m ORDER BY month) AS closing FROM x)
SELECT y.m AS merchant_id, o.name AS merchant_name, y.month, CAST(closing - sold + collected AS BIGINT) AS opening,
       CAST(sold AS BIGINT) AS sold, CAST(collected AS BIGINT) AS collected, CAST(closing AS BIGINT) AS closing
FROM y LEFT JOIN organizations o ON y.m = o.id
"""
