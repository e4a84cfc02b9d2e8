"""Merchant and product views of the loan book: loans, sales and rankings.

**account_loans** is organizations joined to accounts joined to billings, every
match a row. Aggregates over it are computed from loans summed per merchant (or
pricing group) first; the small dimension tables then join the aggregates, not the
loan rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.book import LoanBook, loans
from loanlens.functions.expressions import month_start


def _dim_copies(dim: DataFrame, key: str) -> DataFrame:
    return dim.where(F.col("id").isNotNull()).groupBy(F.col("id").alias(key)).agg(
        F.count(F.lit(1)).alias("dim_copies"))


def account_loans(book: LoanBook) -> DataFrame:
    """``merchant_id, account_id, account_loan``: each loan with its merchant and
    total price (price_unlock), ordered by merchant and account, so that a merchant with
    many loans is sorted in more than one task."""
    o = book.organizations.select(F.col("id").alias("merchant_id"))
    lo = loans(book, "organization_id", billing_cols=("price_unlock",))
    j = lo.join(o, lo["organization_id"] == o["merchant_id"])
    return j.select("merchant_id", "account_id", F.col("price_unlock").alias("account_loan")).orderBy(
        F.col("merchant_id").asc_nulls_last(), "account_id")


ACCOUNT_LOANS_SQL = """
SELECT o.id AS merchant_id, a.id AS account_id, b.price_unlock AS account_loan
FROM organizations o JOIN accounts a ON o.id = a.organization_id JOIN billings b ON a.billing_id = b.id
"""


def top_merchants_by_accounts(book: LoanBook, k: int = 5) -> DataFrame:
    """``count, merchant_id``: the k organization ids with most accounts rows (no
    join: unknown merchants count too); ties by merchant id, null last."""
    g = book.accounts.groupBy(F.col("organization_id").alias("merchant_id")).agg(
        F.count("id").alias("count"))
    return g.orderBy(F.col("count").desc(), F.col("merchant_id").asc_nulls_last()).limit(k).select(
        "count", "merchant_id")


TOP_MERCHANTS_BY_ACCOUNTS_SQL = """
SELECT CAST(count(id) AS BIGINT) AS count, organization_id AS merchant_id FROM accounts
GROUP BY organization_id ORDER BY count(id) DESC, organization_id ASC NULLS LAST LIMIT 5
"""


def merchant_loans_unordered(book: LoanBook) -> DataFrame:
    """``merchant_id, merchant_loan, loans``: account_loans summed per merchant.

    Loans are summed per organization_id before meeting organizations, so the
    merchants holding most loans are combined map-side."""
    lo = loans(book, "organization_id", billing_cols=("price_unlock",))
    per = lo.where(F.col("organization_id").isNotNull()).groupBy(
        F.col("organization_id").alias("merchant_id")).agg(
        F.sum("price_unlock").alias("merchant_loan"), F.count(F.lit(1)).alias("loans"))
    j = per.join(_dim_copies(book.organizations, "merchant_id"), "merchant_id")
    return j.select("merchant_id", (F.col("merchant_loan") * F.col("dim_copies")).alias("merchant_loan"),
                    (F.col("loans") * F.col("dim_copies")).alias("loans"))


def merchant_loans(book: LoanBook) -> DataFrame:
    """``merchant_id, merchant_loan``: loan value per merchant, largest first."""
    return merchant_loans_unordered(book).select("merchant_id", "merchant_loan").orderBy(
        F.col("merchant_loan").desc_nulls_first())


MERCHANT_LOANS_SQL = f"""
SELECT merchant_id, CAST(sum(account_loan) AS BIGINT) AS merchant_loan
FROM ({ACCOUNT_LOANS_SQL}) GROUP BY merchant_id
"""


def top_merchants_by_loans(book: LoanBook, k: int = 5) -> DataFrame:
    """The k merchants with the largest loan value (null first, ties by id)."""
    return merchant_loans_unordered(book).select("merchant_id", "merchant_loan").orderBy(
        F.col("merchant_loan").desc_nulls_first(), F.col("merchant_id").asc_nulls_last()).limit(k)


TOP_MERCHANTS_BY_LOANS_SQL = f"""
SELECT merchant_id, CAST(sum(account_loan) AS BIGINT) AS merchant_loan
FROM ({ACCOUNT_LOANS_SQL}) GROUP BY merchant_id
ORDER BY merchant_loan DESC NULLS FIRST, merchant_id ASC LIMIT 5
"""


def _loans_by_group(book: LoanBook) -> DataFrame:
    """Loans joined to pricing groups, reduced to one row per (group, product):
    ``group_id, product_id, n, sales``."""
    lo = loans(book, "group_id", billing_cols=("price_unlock",)).where(F.col("group_id").isNotNull())
    per = lo.groupBy("group_id").agg(F.count(F.lit(1)).alias("n"), F.sum("price_unlock").alias("sales"))
    g = book.pricing_groups.select(F.col("id").alias("g_id"), "product_id")
    return per.join(g, per["group_id"] == g["g_id"]).drop("g_id")


def group_performance(book: LoanBook) -> DataFrame:
    """``product_group, product_id, sales`` per pricing group, where ``product_id``
    is, as in the original report, a *count* of loans whose group names a product."""
    j = _loans_by_group(book)
    return j.groupBy(F.col("group_id").alias("product_group")).agg(
        F.sum(F.when(F.col("product_id").isNotNull(), F.col("n")).otherwise(0)).alias("product_id"),
        F.sum("sales").alias("sales"))


GROUP_PERFORMANCE_SQL = """
SELECT a.group_id AS product_group, CAST(count(g.product_id) AS BIGINT) AS product_id,
       CAST(sum(b.price_unlock) AS BIGINT) AS sales
FROM accounts a JOIN pricing_groups g ON a.group_id = g.id JOIN billings b ON a.billing_id = b.id
GROUP BY a.group_id
"""


def product_performance(book: LoanBook) -> DataFrame:
    """``product_id, product_count, sales`` per product of the loans' pricing groups,
    most sold first."""
    j = _loans_by_group(book)
    return j.groupBy("product_id").agg(
        F.sum(F.when(F.col("product_id").isNotNull(), F.col("n")).otherwise(0)).alias("product_count"),
        F.sum("sales").alias("sales")).orderBy(F.col("product_count").desc())


PRODUCT_PERFORMANCE_SQL = """
SELECT g.product_id, CAST(count(g.product_id) AS BIGINT) AS product_count,
       CAST(sum(b.price_unlock) AS BIGINT) AS sales
FROM accounts a JOIN pricing_groups g ON a.group_id = g.id JOIN billings b ON a.billing_id = b.id
GROUP BY g.product_id
"""


def price_profile(book: LoanBook) -> DataFrame:
    """One row: ``loans`` with a price, ``mean_price`` and ``share_above`` the mean.

    The mean is a scalar subquery evaluated once; the share is a second pass."""
    lo = loans(book, billing_cols=("price_unlock",)).where(F.col("price_unlock").isNotNull())
    mean = lo.agg(F.avg("price_unlock")).scalar()
    return lo.agg(
        F.count(F.lit(1)).alias("loans"),
        F.avg("price_unlock").alias("mean_price"),
        F.try_divide(F.count_if(F.col("price_unlock") > mean), F.count(F.lit(1))).alias("share_above"),
    )


PRICE_PROFILE_SQL = """
WITH l AS (SELECT b.price_unlock AS p FROM accounts a JOIN billings b ON a.billing_id = b.id
           WHERE b.price_unlock IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS loans, avg(p) AS mean_price,
       CAST(count_if(p > (SELECT avg(p) FROM l)) AS DOUBLE) / NULLIF(count(*), 0) AS share_above FROM l
"""


def merchant_concentration(book: LoanBook, k: int = 2) -> DataFrame:
    """One row: ``merchants`` with a loan value and ``top_share`` held by the k
    largest. The top k come from a distributed top-k, not a global sort."""
    ml = merchant_loans_unordered(book).where(F.col("merchant_loan").isNotNull())
    top = ml.orderBy(F.col("merchant_loan").desc()).limit(k).agg(F.sum("merchant_loan")).scalar()
    return ml.agg(
        F.count(F.lit(1)).alias("merchants"),
        F.try_divide(top.cast("double"), F.nullif(F.sum("merchant_loan"), F.lit(0)).cast("double"))
        .alias("top_share"),
    )


MERCHANT_CONCENTRATION_SQL = f"""
WITH m AS (SELECT * FROM ({MERCHANT_LOANS_SQL}) WHERE merchant_loan IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS merchants,
       CAST((SELECT sum(merchant_loan) FROM (SELECT merchant_loan FROM m ORDER BY merchant_loan DESC LIMIT 2))
            AS DOUBLE) / NULLIF(sum(merchant_loan), 0) AS top_share
FROM m
"""


def merchant_monthly_ranking(book: LoanBook) -> DataFrame:
    """``month, merchant_id, sales, loans, rank``: merchants ranked by loan value in
    each sale month; ties share a rank. The window is partitioned by month over
    merchant aggregates, so each window group holds at most one row per merchant."""
    lo = loans(book, "organization_id", billing_cols=("price_unlock", "created_when")).where(
        F.col("billing_created").isNotNull() & F.col("price_unlock").isNotNull())
    per = lo.groupBy(F.col("organization_id").alias("merchant_id"),
                     month_start("billing_created").alias("month")).agg(
        F.sum("price_unlock").alias("sales"), F.count(F.lit(1)).alias("loans"))
    j = per.join(_dim_copies(book.organizations, "merchant_id"), "merchant_id").select(
        "month", "merchant_id", (F.col("sales") * F.col("dim_copies")).alias("sales"),
        (F.col("loans") * F.col("dim_copies")).alias("loans"))
    w = Window.partitionBy("month").orderBy(F.col("sales").desc())
    return j.withColumn("rank", F.rank().over(w).cast("int"))


MERCHANT_MONTHLY_RANKING_SQL = """
WITH s AS (
  SELECT CAST(date_trunc('month', b.created_when) AS DATE) AS month, o.id AS merchant_id,
         CAST(sum(b.price_unlock) AS BIGINT) AS sales, CAST(count(*) AS BIGINT) AS loans
  FROM organizations o JOIN accounts a ON o.id = a.organization_id JOIN billings b ON a.billing_id = b.id
  WHERE b.created_when IS NOT NULL AND b.price_unlock IS NOT NULL GROUP BY 1, 2)
SELECT month, merchant_id, sales, loans,
       CAST(rank() OVER (PARTITION BY month ORDER BY sales DESC) AS INTEGER) AS rank FROM s
"""


def top_accounts_per_merchant(book: LoanBook, k: int = 3, salt_buckets: int = 64) -> DataFrame:
    """``merchant_id, rank, account_id, collected_payment``: the k accounts that paid
    the most within each merchant (ties by account id).

    Top-k runs in two stages so that a merchant holding a large share of all accounts
    is not ranked in one task: first within (merchant, hash bucket of the account),
    then over the at most ``k × salt_buckets`` survivors of each merchant."""
    from loanlens.operators.cashflow import account_collections

    coll = account_collections(book)
    pairs = book.accounts.where(F.col("id").isNotNull()).select(
        F.col("id").alias("account_id"), F.col("organization_id").alias("merchant_id")).distinct()
    j = coll.join(pairs, "account_id")
    order = [F.col("collected_payment").desc(), F.col("account_id").asc()]
    salted = j.withColumn("bucket", F.pmod(F.xxhash64("account_id"), F.lit(salt_buckets)))
    stage1 = salted.withColumn(
        "r", F.row_number().over(Window.partitionBy("merchant_id", "bucket").orderBy(*order))
    ).where(F.col("r") <= k)
    stage2 = stage1.withColumn(
        "rank", F.row_number().over(Window.partitionBy("merchant_id").orderBy(*order)).cast("int")
    ).where(F.col("rank") <= k)
    return stage2.select("merchant_id", "rank", "account_id", "collected_payment")


TOP_ACCOUNTS_PER_MERCHANT_SQL = """
WITH c AS (
  SELECT a.id AS account_id,
         CAST(sum(CASE WHEN r.currency = 'USD' AND year(r.effective_when) = 2022 THEN r.amount * 100
                       WHEN r.currency = 'USD' AND year(r.effective_when) = 2023 THEN r.amount * 110
                       ELSE r.amount END) AS BIGINT) AS collected_payment
  FROM payments p JOIN accounts a ON p.account_id = a.id JOIN receipts r ON p.receipt_id = r.id
  WHERE r.amount >= 0 GROUP BY a.id),
m AS (SELECT DISTINCT id, organization_id FROM accounts WHERE id IS NOT NULL)
SELECT * FROM (
  SELECT m.organization_id AS merchant_id,
         CAST(row_number() OVER (PARTITION BY m.organization_id
                                 ORDER BY c.collected_payment DESC, c.account_id) AS INTEGER) AS rank,
         c.account_id, c.collected_payment
  FROM c JOIN m ON c.account_id = m.id) WHERE rank <= 3
"""
