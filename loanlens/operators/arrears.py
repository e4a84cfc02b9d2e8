"""Arrears roll rates: how loans move between arrears buckets from one month end to
the next, and the long-run share of active loans in each bucket.

At each month end (capped at the report date) a loan's arrears are the amount due
so far by the straight-line terms less the clean money paid so far. Arrears are
expressed in days of instalment (arrears × term / price) and bucketed as ``current``
(nothing overdue), ``1-30``, ``31-60``, ``61-90``, ``90+``, or ``paid_off`` once the
price is covered. Roll rates are the pooled month-to-month transition shares. The
long-run share is the stationary distribution of the transitions among the arrears
buckets (leaving ``paid_off`` aside, which absorbs every loan eventually), found by
an exact solve over the at most 25 transition cells.
"""

from __future__ import annotations

import datetime as dt

import numpy as np

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.book import LoanBook
from loanlens.functions.expressions import days_sql, lit_date
from loanlens.operators.kpis import CLEAN_PAYMENTS_SQL, _dated_loans, _paid_months_to, due_cents
from loanlens.operators.lifecycle import arrears_expr, loan_balances, outstanding_expr
from loanlens.policy import DEFAULT_POLICY, Policy
from loanlens.session import cut_lineage

ACTIVE_BUCKETS = ("current", "1-30", "31-60", "61-90", "90+")
BUCKETS = (*ACTIVE_BUCKETS, "paid_off")


def loan_month_states(book: LoanBook, as_of: dt.date | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``loan_key, account_id, month, price_unlock, term_days, paid, due, bucket``
    for each loan and month end
    from its registration month to the month of ``as_of``."""
    as_of = as_of or policy.as_of
    asof = lit_date(as_of)
    asof_month = F.trunc(asof, "month")
    lo = _dated_loans(book).where(F.col("reg_date") <= asof)
    # A stored key per loan row keeps repeated loan rows apart in the windows below.
    lo = cut_lineage(lo.select("account_id", "reg_date", "price_unlock", "term_days").withColumn(
        "loan_key", F.monotonically_increasing_id()))
    grid = lo.select("loan_key", "account_id", "reg_date", "price_unlock", "term_days", F.explode(
        F.sequence(F.trunc("reg_date", "month"), asof_month, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    # Cumulative clean money per account and month, over a (account, month) grid.
    per_month = _paid_months_to(book, as_of, policy).withColumnRenamed("paid", "inc")
    before = per_month.join(lo.groupBy("account_id").agg(F.min(F.trunc("reg_date", "month")).alias("first")),
                            "account_id")
    acct_grid = grid.select("account_id", "month").distinct()
    carried = before.where(F.col("pay_month") < F.col("first")).groupBy("account_id").agg(
        F.sum("inc").alias("carried"))
    inc = acct_grid.join(per_month.withColumnRenamed("pay_month", "month"), ["account_id", "month"], "left").join(
        carried, "account_id", "left")
    w = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    cum = inc.select("account_id", "month", (F.coalesce(F.sum("inc").over(w), F.lit(0))
                                             + F.coalesce("carried", F.lit(0))).alias("paid"))
    states = grid.join(cum, ["account_id", "month"])
    end = F.least(F.last_day("month"), asof)
    due = due_cents(F.col("price_unlock"), F.col("term_days"), F.col("reg_date"), end) / F.lit(100)
    dpd = (due - F.col("paid")) * F.col("term_days") / F.col("price_unlock")
    bucket = (F.when(F.col("paid") >= F.col("price_unlock"), F.lit("paid_off"))
              .when(dpd <= 0, F.lit("current")).when(dpd <= 30, F.lit("1-30"))
              .when(dpd <= 60, F.lit("31-60")).when(dpd <= 90, F.lit("61-90")).otherwise(F.lit("90+")))
    return states.select("loan_key", "account_id", "month", "price_unlock", "term_days", "paid", due.alias("due"),
                         bucket.alias("bucket"))


def _stationary(counts: dict[tuple[str, str], int]) -> dict[str, float]:
    """Long-run share of each active bucket for a chain started evenly over them: the
    limit of the average share over the first k months as k grows, solved exactly.

    A bucket with no recorded move keeps its loans. The answer adds, for each closed
    class of buckets, its stationary distribution weighted by the chance that a
    loan ends up in that class; unlike repeated multiplication it also holds for a
    chain that cycles between buckets."""
    n = len(ACTIVE_BUCKETS)
    p = np.zeros((n, n))
    for i, f in enumerate(ACTIVE_BUCKETS):
        row = sum(counts.get((f, t), 0) for t in ACTIVE_BUCKETS)
        if row == 0:
            p[i, i] = 1.0
            continue
        for j, t in enumerate(ACTIVE_BUCKETS):
            p[i, j] = counts.get((f, t), 0) / row
    reach = (p > 0) | np.eye(n, dtype=bool)
    for k in range(n):
        reach = reach | np.outer(reach[:, k], reach[k, :])
    recurrent = [i for i in range(n) if all(reach[j, i] for j in range(n) if reach[i, j])]
    classes = sorted({tuple(j for j in recurrent if reach[i, j]) for i in recurrent})
    transient = [i for i in range(n) if i not in recurrent]
    weight = np.array([len(c) / n for c in classes])
    if transient:
        q = p[np.ix_(transient, transient)]
        into = np.array([[p[t, list(c)].sum() for c in classes] for t in transient])
        absorbed = np.linalg.solve(np.eye(len(transient)) - q, into)
        weight = weight + absorbed.sum(axis=0) / n
    share = np.zeros(n)
    for c, w in zip(classes, weight):
        pc = p[np.ix_(c, c)]
        a = np.vstack([pc.T - np.eye(len(c)), np.ones((1, len(c)))])
        rhs = np.concatenate([np.zeros(len(c)), [1.0]])
        share[list(c)] += w * np.linalg.lstsq(a, rhs, rcond=None)[0]
    return {b: float(share[i]) for i, b in enumerate(ACTIVE_BUCKETS)}


def arrears_roll_rates(book: LoanBook, as_of: dt.date | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``from_bucket, to_bucket, transitions, roll_rate, long_run_share``: pooled
    month-to-month moves between buckets, each move's share of its from-bucket, and
    the long-run share of active loans in the from-bucket."""
    states = loan_month_states(book, as_of, policy)
    w = Window.partitionBy("loan_key").orderBy("month")
    moves = states.select(F.lag("bucket").over(w).alias("from_bucket"), F.col("bucket").alias("to_bucket")).where(
        F.col("from_bucket").isNotNull())
    counts = moves.groupBy("from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("transitions"))
    counts = cut_lineage(counts)
    rate = F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_bucket"))
    # At most 36 (from, to) cells exist, so the chain is solved on these few rows.
    cells = {(r["from_bucket"], r["to_bucket"]): r["transitions"] for r in counts.collect()}
    share = _stationary(cells)
    spark = book.accounts.sparkSession
    shares = spark.createDataFrame([(b, float(share.get(b, 0.0))) for b in ACTIVE_BUCKETS],
                                   "from_bucket string, long_run_share double")
    return counts.select("from_bucket", "to_bucket", "transitions", rate.alias("roll_rate")).join(
        shares, "from_bucket", "left")


def portfolio_at_risk(book: LoanBook, as_of: dt.date | None = None, days: int = 30,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``month, loans, outstanding, at_risk, par``: at each month end, the money still
    owed on active loans (price less clean money paid, loans not yet paid off), the
    part owed on loans more than ``days`` days of installments behind, and their ratio
    (PAR30 by default)."""
    states = loan_month_states(book, as_of, policy)
    active = states.where(F.col("bucket") != "paid_off")
    owed = (F.col("price_unlock") - F.col("paid")).cast("bigint")
    behind = (F.col("due") - F.col("paid")) * F.col("term_days") / F.col("price_unlock") > days
    return active.groupBy("month").agg(
        F.count(F.lit(1)).alias("loans"), F.sum(owed).alias("outstanding"),
        F.sum(F.when(behind, owed).otherwise(0)).alias("at_risk"),
    ).withColumn("par", F.try_divide(F.col("at_risk").cast("double"), F.nullif("outstanding", F.lit(0)).cast("double")))


def merchant_arrears(book: LoanBook, as_of: dt.date | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``merchant_id, loans, loans_in_arrears, arrears, outstanding, arrears_share,
    max_days_past_due`` per merchant at ``as_of``, most money overdue first.

    Each dated, priced, termed loan of a known merchant contributes its arrears (due by
    the straight-line terms less clean money paid, never below zero) and its
    outstanding price. Days past due are arrears in days of instalment
    (arrears × term / price); the share is arrears over outstanding. Loans are reduced
    to one row each before the per-merchant aggregate, which combines map-side, so a
    merchant holding a large share of the book is never one large group."""
    as_of = as_of or policy.as_of
    merchants = book.organizations.select(F.col("id").alias("organization_id"))
    lo = loan_balances(book, as_of, policy, "organization_id").join(merchants, "organization_id", "left_semi")
    arrears = arrears_expr()
    dpd = F.try_divide(arrears.cast("double") * F.col("term_days"), F.col("price_unlock").cast("double"))
    per_loan = lo.select("organization_id", arrears.alias("arrears"), outstanding_expr().alias("outstanding"),
                         dpd.alias("dpd"))
    g = per_loan.groupBy(F.col("organization_id").alias("merchant_id")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(F.col("arrears") > 0).alias("loans_in_arrears"),
        F.sum("arrears").cast(T.DecimalType(38, 2)).alias("arrears"),
        F.sum("outstanding").cast("bigint").alias("outstanding"),
        F.max("dpd").alias("max_days_past_due"),
    )
    share = F.try_divide(F.col("arrears").cast("double"), F.nullif(F.col("outstanding"), F.lit(0)).cast("double"))
    return g.select("merchant_id", "loans", "loans_in_arrears", "arrears", "outstanding",
                    share.alias("arrears_share"), "max_days_past_due").orderBy(
        F.col("arrears").desc_nulls_last(), F.col("merchant_id").asc_nulls_last())


MERCHANT_ARREARS_SQL = f"""
WITH lo AS (
  SELECT a.id AS account_id, a.organization_id AS merchant_id, CAST(a.registration_date AS DATE) AS r,
         b.price_unlock AS price, {days_sql('a.nominal_term')} AS t
  FROM accounts a JOIN billings b ON a.billing_id = b.id
  WHERE a.registration_date IS NOT NULL AND b.price_unlock IS NOT NULL AND {days_sql('a.nominal_term')} > 0
    AND CAST(a.registration_date AS DATE) <= DATE '2023-08-31'
    AND a.organization_id IN (SELECT id FROM organizations)),
cp AS ({CLEAN_PAYMENTS_SQL}),
p AS (SELECT account_id, sum(base_amount) AS paid FROM cp
      WHERE effective_date <= DATE '2023-08-31' GROUP BY account_id),
b AS (SELECT lo.merchant_id, lo.t, lo.price, CAST(coalesce(p.paid, 0) AS BIGINT) AS paid,
             CAST(((CAST(lo.price AS HUGEINT) * 100 * least(lo.t, datediff('day', lo.r, DATE '2023-08-31'))) // lo.t)
                  / 100.0 AS DECIMAL(38,2)) AS due
      FROM lo LEFT JOIN p ON lo.account_id = p.account_id),
l AS (SELECT merchant_id, t, price, CAST(greatest(due - paid, 0) AS DECIMAL(38,2)) AS arrears,
             CAST(greatest(price - paid, 0) AS BIGINT) AS outstanding FROM b)
SELECT merchant_id, CAST(count(*) AS BIGINT) AS loans, CAST(count_if(arrears > 0) AS BIGINT) AS loans_in_arrears,
       CAST(sum(arrears) AS DECIMAL(38,2)) AS arrears, CAST(sum(outstanding) AS BIGINT) AS outstanding,
       CAST(sum(arrears) AS DOUBLE) / NULLIF(CAST(sum(outstanding) AS DOUBLE), 0) AS arrears_share,
       max(CAST(arrears AS DOUBLE) * t / NULLIF(CAST(price AS DOUBLE), 0)) AS max_days_past_due
FROM l GROUP BY merchant_id
"""
