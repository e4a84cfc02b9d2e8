"""Money without a payment: which loan's missing down payment an unlinked receipt may be."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.book import LoanBook, clean_amounts, loans
from loanlens.functions.expressions import base_amount, base_sql, in_fiscal_years, valid_amount
from loanlens.operators.kpis import CLEAN_PAYMENTS_SQL
from loanlens.policy import DEFAULT_POLICY, Policy


def missing_down_payments(book: LoanBook, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``account_id, day, amount``: upfront prices of loans whose account paid nothing on the
    day of registration."""
    due = loans(book, "registration_date", billing_cols=("price_upfront",)).select(
        "account_id", F.to_date("registration_date").alias("day"), F.col("price_upfront").alias("amount")).where(
        F.col("account_id").isNotNull() & F.col("day").isNotNull() & (F.col("amount") > 0)).distinct()
    paid = clean_amounts(book, policy).select("account_id", F.col("effective_date").alias("day"))
    return due.join(paid, ["account_id", "day"], "left_anti")


def unlinked_receipt_matches(book: LoanBook, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``receipt_id, day, amount, fitting_loans, account_id`` for every clean receipt that no
    payment refers to.

    A receipt fits a loan if it has the amount and the day of its missing down payment. It is
    given to an account only if it fits no other account and the account fits no other receipt.

    Popular prices make many loans and receipts share a day and an amount. They never meet one
    by one: each day and amount brings its number of accounts and its range of receipt ids, and
    an account fits a single receipt exactly if the range over all its loans is one id."""
    linked = book.payments.where(F.col("receipt_id").isNotNull()).select("receipt_id")
    receipts = book.receipts.where(
        F.col("id").isNotNull() & valid_amount("amount") & in_fiscal_years("effective_when", policy)).select(
        F.col("id").alias("receipt_id"), F.to_date("effective_when").alias("day"),
        base_amount("amount", "currency", "effective_when", policy).alias("amount"),
    ).join(linked, "receipt_id", "left_anti").distinct()

    key = ["day", "amount"]
    due = missing_down_payments(book, policy)
    offered = receipts.groupBy(key).agg(F.min("receipt_id").alias("low"), F.max("receipt_id").alias("high"))
    offered = due.join(offered, key).groupBy("account_id").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    wanted = due.join(offered, "account_id").groupBy(key).agg(
        F.count("*").alias("fitting_loans"), F.min("account_id").alias("only"), F.min("low").alias("low"), F.max("high").alias("high"))
    sure = (F.col("fitting_loans") == 1) & (F.col("low") == F.col("high"))
    return receipts.join(wanted, key, "left").select(
        "receipt_id", "day", "amount", F.coalesce("fitting_loans", F.lit(0).cast("long")).alias("fitting_loans"),
        F.when(sure, F.col("only")).alias("account_id"))


UNLINKED_RECEIPT_MATCHES_SQL = f"""
WITH r AS (SELECT DISTINCT id AS receipt_id, CAST(effective_when AS DATE) AS day,
                  {base_sql('amount', 'currency', 'effective_when')} AS amount
           FROM receipts WHERE amount >= 0 AND year(effective_when) IN (2022, 2023)
             AND id NOT IN (SELECT receipt_id FROM payments WHERE receipt_id IS NOT NULL)),
due AS (SELECT DISTINCT a.id AS account_id, CAST(a.registration_date AS DATE) AS day, b.price_upfront AS amount
        FROM accounts a JOIN billings b ON a.billing_id = b.id
        WHERE a.registration_date IS NOT NULL AND b.price_upfront > 0
          AND NOT EXISTS (SELECT 1 FROM ({CLEAN_PAYMENTS_SQL}) c
                          WHERE c.account_id = a.id AND c.effective_date = CAST(a.registration_date AS DATE))),
fits AS (SELECT DISTINCT r.*, due.account_id FROM r JOIN due USING (day, amount)),
rivals AS (SELECT account_id, count(DISTINCT receipt_id) AS receipts FROM fits GROUP BY 1)
SELECT r.receipt_id, r.day, r.amount, count(f.account_id) AS fitting_loans,
       CASE WHEN count(f.account_id) = 1 AND max(v.receipts) = 1 THEN min(f.account_id) END AS account_id
FROM r LEFT JOIN fits f USING (receipt_id, day, amount) LEFT JOIN rivals v ON f.account_id = v.account_id
GROUP BY 1, 2, 3
"""
