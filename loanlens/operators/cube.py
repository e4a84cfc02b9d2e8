"""Sales and active accounts by merchant, product and month with all subtotals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.book import LoanBook, clean_amounts, loans
from loanlens.functions.expressions import month_start
from loanlens.operators.kpis import CLEAN_PAYMENTS_SQL
from loanlens.policy import DEFAULT_POLICY, Policy

DIMENSIONS = ("merchant_id", "product_id", "month")
# Registers of a distinct-count sketch as a power of two: 2^14 keep the error near 0.7%.
SKETCH_SIZE = 14


def portfolio_cube(book: LoanBook, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``by_merchant, by_product, by_month, merchant_id, product_id, month, sales,
    active_accounts`` for each of the eight ways to keep or drop the three dimensions.

    Sales count in the month of the sale and add up to the subtotals. Accounts are active in
    the months in which they paid; one that pays in several months counts once in their
    subtotal. That needs distinct counts, which don't add up, so each finest cell keeps a
    sketch of its accounts, and a subtotal merges them. Both tables are reduced to the finest
    cells first: the eight groupings are made of cells, never of loans or payments."""
    products = book.pricing_groups.select(F.col("id").alias("g_id"), "product_id")

    def cells(rows: DataFrame, month: Column, sales: Column, accounts: Column) -> DataFrame:
        return rows.join(products, F.col("group_id") == F.col("g_id"), "left").groupBy(
            F.col("organization_id").alias("merchant_id"), "product_id", month.alias("month")).agg(
            sales.alias("sales"), accounts.alias("accounts"))

    sold = cells(loans(book, "organization_id", "group_id", billing_cols=("price_unlock", "created_when")),
                 month_start("billing_created"), F.sum("price_unlock"), F.lit(None).cast("binary"))
    paid = clean_amounts(book, policy).select("account_id", F.trunc("effective_date", "month").alias("paid_month")).distinct()
    owners = book.accounts.select(F.col("id").alias("account_id"), "organization_id", "group_id").distinct()
    active = cells(paid.join(owners, "account_id"), F.col("paid_month"), F.lit(None).cast("long"),
                   F.hll_sketch_agg("account_id", F.lit(SKETCH_SIZE)))

    kept = [(F.grouping(c) == 0).alias(f"by_{c.removesuffix('_id')}") for c in DIMENSIONS]
    count = F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("accounts")), F.lit(0))
    return sold.union(active).cube(*DIMENSIONS).agg(
        *kept, F.sum("sales").alias("sales"), count.cast("long").alias("active_accounts")).select(
        "by_merchant", "by_product", "by_month", *DIMENSIONS, "sales", "active_accounts")


PORTFOLIO_CUBE_SQL = f"""
WITH x AS (
  SELECT a.organization_id AS merchant_id, g.product_id, CAST(date_trunc('month', b.created_when) AS DATE) AS month,
         b.price_unlock AS price, NULL AS account_id
  FROM accounts a JOIN billings b ON a.billing_id = b.id LEFT JOIN pricing_groups g ON a.group_id = g.id
  UNION ALL
  SELECT a.organization_id, g.product_id, CAST(date_trunc('month', c.effective_date) AS DATE), NULL, a.id
  FROM (SELECT DISTINCT account_id, effective_date FROM ({CLEAN_PAYMENTS_SQL})) c JOIN accounts a ON c.account_id = a.id
  LEFT JOIN pricing_groups g ON a.group_id = g.id)
SELECT grouping(merchant_id) = 0 AS by_merchant, grouping(product_id) = 0 AS by_product, grouping(month) = 0 AS by_month,
       merchant_id, product_id, month, CAST(sum(price) AS BIGINT) AS sales, count(DISTINCT account_id) AS active_accounts
FROM x GROUP BY CUBE (merchant_id, product_id, month)
"""
