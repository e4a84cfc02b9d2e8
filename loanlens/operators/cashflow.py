"""Money in and money out: collections per account and month, disbursements per month.

Collections join payments to receipts and accounts. To keep the pooled account (a
single id holding a large share of all payments) from forming one skewed group, the
payment-receipt rows are summed per account (and month) with a map-side combine
first, and only then meet the accounts copy count, which restores exactly the
multiplicity of the row-level join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.book import LoanBook, account_copies, clean_amounts, payment_receipts
from loanlens.functions.expressions import (
    base_amount,
    base_sql,
    lit_date,
    month_name,
    month_name_sql,
    month_start,
    valid_amount,
)
from loanlens.policy import DEFAULT_POLICY, Policy


def _weighted_by_account(per_account: DataFrame, weights: DataFrame, *sums: str) -> DataFrame:
    j = per_account.join(weights, "account_id")
    return j.select(*[c for c in j.columns if c not in sums and c != "copies"],
                    *[(F.col(s) * F.col("copies")).alias(s) for s in sums])


def account_collections(book: LoanBook, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``account_id, collected_payment``: base-currency money per account, valid
    amounts only, no date filter (1900 and 2024 receipts count); largest first."""
    pr = payment_receipts(book, valid_amount("amount"), policy)
    per_account = pr.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.sum("base_amount").alias("collected_payment"))
    out = _weighted_by_account(per_account, account_copies(book), "collected_payment")
    return out.orderBy(F.col("collected_payment").desc_nulls_first())


ACCOUNT_COLLECTIONS_SQL = f"""
SELECT a.id AS account_id,
       CAST(sum({base_sql('r.amount', 'r.currency', 'r.effective_when')}) AS BIGINT) AS collected_payment
FROM payments p JOIN accounts a ON p.account_id = a.id JOIN receipts r ON p.receipt_id = r.id
WHERE r.amount >= 0 GROUP BY a.id
"""


def _one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates with disjoint non-null columns into one row."""
    df = frames[0]
    for f in frames[1:]:
        df = df.unionByName(f, allowMissingColumns=True)
    return df.agg(*[F.max(c).alias(c) for c in frames[0].columns + [
        c for f in frames[1:] for c in f.columns if c not in frames[0].columns]])


def portfolio_totals(book: LoanBook, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row: ``collected_payments`` (paid rows also joined to organizations, valid
    amounts, no date filter) and ``disbursed_loan`` (sum of account_loans)."""
    orgs = book.organizations.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("org_copies"))
    acc_w = (
        book.accounts.where(F.col("id").isNotNull()).select(F.col("id").alias("account_id"), "organization_id")
        .join(orgs, F.col("organization_id") == orgs["id"])
        .groupBy("account_id").agg(F.sum("org_copies").alias("copies"))
    )
    pr = payment_receipts(book, valid_amount("amount"), policy)
    per_account = pr.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.sum("base_amount").alias("collected"))
    collected = _weighted_by_account(per_account, acc_w, "collected").agg(
        F.sum("collected").alias("collected_payments"))
    from loanlens.operators.portfolio import merchant_loans_unordered
    disbursed = merchant_loans_unordered(book).agg(F.sum("merchant_loan").alias("disbursed_loan"))
    return _one_row(collected, disbursed)


PORTFOLIO_TOTALS_SQL = f"""
SELECT
 (SELECT CAST(sum({base_sql('r.amount', 'r.currency', 'r.effective_when')}) AS BIGINT)
  FROM payments p JOIN accounts a ON p.account_id = a.id
  JOIN organizations o ON a.organization_id = o.id JOIN receipts r ON p.receipt_id = r.id
  WHERE r.amount >= 0) AS collected_payments,
 (SELECT CAST(sum(b.price_unlock) AS BIGINT) FROM organizations o
  JOIN accounts a ON o.id = a.organization_id JOIN billings b ON a.billing_id = b.id) AS disbursed_loan
"""


def _clean_account_months(book: LoanBook, policy: Policy) -> DataFrame:
    """Clean collections summed per (account_id, month), before the accounts join."""
    return (
        clean_amounts(book, policy)
        .groupBy("account_id", F.trunc("effective_date", "month").alias("month"))
        .agg(F.sum("paid").alias("collected"), F.sum("payments").alias("payments"))
    )


def collections_by_month(book: LoanBook, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``month, collected``: clean collections per receipt month (month = first day)."""
    per = _weighted_by_account(_clean_account_months(book, policy), account_copies(book), "collected")
    return per.groupBy("month").agg(F.sum("collected").alias("collected"))


def monthly_collections(book: LoanBook, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``collection_year, collection_month, monthly_collection`` for fiscal-year
    receipts with valid amounts, in date order."""
    return dated_collections(collections_by_month(book, policy))


def dated_collections(by_month: DataFrame) -> DataFrame:
    return by_month.orderBy("month").select(
        F.year("month").alias("collection_year"), month_name("month").alias("collection_month"),
        F.col("collected").alias("monthly_collection"))


MONTHLY_COLLECTIONS_SQL = f"""
SELECT CAST(year(r.effective_when) AS INTEGER) AS collection_year,
       {month_name_sql('r.effective_when')} AS collection_month,
       CAST(sum({base_sql('r.amount', 'r.currency', 'r.effective_when')}) AS BIGINT) AS monthly_collection
FROM payments p JOIN accounts a ON p.account_id = a.id JOIN receipts r ON p.receipt_id = r.id
WHERE r.amount >= 0 AND year(r.effective_when) IN (2022, 2023)
GROUP BY 1, 2
"""


def disbursements_by_month(book: LoanBook) -> DataFrame:
    """``month, disbursed``: sum of price_unlock over loans by month of the billing's
    creation (the sale); null month is one group.

    The accounts side is first reduced to a count per billing id, so the join with
    billings is many-to-one whatever the sharing of billings."""
    per_billing = (
        book.accounts.where(F.col("billing_id").isNotNull())
        .groupBy("billing_id").agg(F.count(F.lit(1)).alias("copies"))
    )
    b = book.billings.select(F.col("id").alias("billing_id"), "created_when", "price_unlock")
    j = b.join(per_billing, "billing_id")
    return j.groupBy(month_start("created_when").alias("month")).agg(
        F.sum(F.col("price_unlock") * F.col("copies")).alias("disbursed"))


def monthly_disbursements(book: LoanBook) -> DataFrame:
    """``disbursed_month, disbursed_year, monthly_disbursement`` by sale month, in
    date order with the undated group last."""
    return dated_disbursements(disbursements_by_month(book))


def dated_disbursements(by_month: DataFrame) -> DataFrame:
    return by_month.orderBy(F.col("month").asc_nulls_last()).select(
        month_name("month").alias("disbursed_month"), F.year("month").alias("disbursed_year"),
        F.col("disbursed").alias("monthly_disbursement"))


MONTHLY_DISBURSEMENTS_SQL = f"""
SELECT {month_name_sql('b.created_when')} AS disbursed_month,
       CAST(year(b.created_when) AS INTEGER) AS disbursed_year,
       CAST(sum(b.price_unlock) AS BIGINT) AS monthly_disbursement
FROM accounts a JOIN billings b ON a.billing_id = b.id
GROUP BY 1, 2
"""


def monthly_cash_flow(book: LoanBook, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every disbursement month beside that month's clean collections (null when
    none); collection-only months are left out. Both sides are month aggregates, so
    the final join is tiny."""
    return side_by_side(disbursements_by_month(book), collections_by_month(book, policy))


def side_by_side(disbursements: DataFrame, collections: DataFrame) -> DataFrame:
    c = collections.withColumnRenamed("month", "c_month")
    j = disbursements.join(c, disbursements["month"] == c["c_month"], "left")
    return j.orderBy(F.col("month").asc_nulls_last()).select(
        month_name("month").alias("disbursed_month"), F.year("month").alias("disbursed_year"),
        F.col("disbursed").alias("monthly_disbursement"),
        F.col("collected").alias("monthly_collection"))


MONTHLY_CASH_FLOW_SQL = f"""
WITH dis AS ({MONTHLY_DISBURSEMENTS_SQL}), col AS ({MONTHLY_COLLECTIONS_SQL})
SELECT dis.disbursed_month, dis.disbursed_year, dis.monthly_disbursement, col.monthly_collection
FROM dis LEFT JOIN col ON dis.disbursed_year = col.collection_year
 AND dis.disbursed_month = col.collection_month
"""


def cash_flow_between(book: LoanBook, first_month: dt.date, last_month: dt.date,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``month, disbursed, collected`` for every calendar month from first to last; null in
    months without."""
    bounds = [F.trunc(lit_date(day), "month") for day in (first_month, last_month)]
    months = book.accounts.sparkSession.range(1).select(F.explode(F.sequence(*bounds, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return months.join(disbursements_by_month(book), "month", "left").join(
        collections_by_month(book, policy), "month", "left").orderBy("month")


def merchant_monthly_collections(book: LoanBook, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``merchant_id, month, collected, payments``: clean collections per merchant
    (the joined account row's organization_id) and receipt month."""
    per = _clean_account_months(book, policy)
    acc = book.accounts.where(F.col("id").isNotNull()).select(
        F.col("id").alias("account_id"), F.col("organization_id").alias("merchant_id"))
    return per.join(acc, "account_id").groupBy("merchant_id", "month").agg(
        F.sum("collected").alias("collected"), F.sum("payments").alias("payments"))


MERCHANT_MONTHLY_COLLECTIONS_SQL = f"""
SELECT a.organization_id AS merchant_id, CAST(date_trunc('month', r.effective_when) AS DATE) AS month,
       CAST(sum({base_sql('r.amount', 'r.currency', 'r.effective_when')}) AS BIGINT) AS collected,
       CAST(count(*) AS BIGINT) AS payments
FROM payments p JOIN accounts a ON p.account_id = a.id JOIN receipts r ON p.receipt_id = r.id
WHERE r.amount >= 0 AND year(r.effective_when) IN (2022, 2023)
GROUP BY 1, 2
"""


def receipt_currency_months(book: LoanBook, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``currency, month, receipts, raw_amount, base_amount``: dated receipts with a
    valid amount per currency code as stored and month, raw and converted."""
    r = book.receipts.where(F.col("effective_when").isNotNull() & valid_amount("amount"))
    return r.groupBy("currency", month_start("effective_when").alias("month")).agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("amount").alias("raw_amount"),
        F.sum(base_amount("amount", "currency", "effective_when", policy)).alias("base_amount"))


RECEIPT_CURRENCY_MONTHS_SQL = f"""
SELECT currency, CAST(date_trunc('month', effective_when) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS receipts, CAST(sum(amount) AS BIGINT) AS raw_amount,
       CAST(sum({base_sql('amount', 'currency', 'effective_when')}) AS BIGINT) AS base_amount
FROM receipts WHERE effective_when IS NOT NULL AND amount >= 0
GROUP BY 1, 2
"""
