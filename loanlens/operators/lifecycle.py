"""Loan lifecycle: money paid over time, unlock dates, balances and cohort curves.

Running totals are needed per account, and one pooled account can hold a large share
of all payments. So payments are first summed per (account, day) with a map-side
combine; every window below then runs over at most one row per day of an account,
never over raw payment rows. Because clean amounts are never negative, the first day
whose end-of-day running total exceeds the price is exactly the day of the first
payment that pushes the total over it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.book import LoanBook, clean_payment_days, loan_terms_base, with_clean_days
from loanlens.functions.expressions import days_sql, lit_date
from loanlens.operators.kpis import CLEAN_PAYMENTS_SQL, _dated_loans, _paid_months_to, due_cents
from loanlens.policy import DEFAULT_POLICY, Policy


def account_paid_totals(book: LoanBook, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``account_id, lifetime_paid``: all clean payments per account."""
    return clean_payment_days(book, policy).groupBy("account_id").agg(F.sum("paid").alias("lifetime_paid"))


def unlock_dates(book: LoanBook, loan_prices: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``account_id, price_unlock, unlocked_on`` for each distinct (account, price):
    the first day the account's running clean total exceeds the price strictly."""
    days = clean_payment_days(book, policy)
    w = Window.partitionBy("account_id").orderBy("effective_date").rowsBetween(Window.unboundedPreceding, 0)
    cum = days.select("account_id", "effective_date", F.sum("paid").over(w).alias("cum"))
    prices = loan_prices.where(F.col("price_unlock").isNotNull()).select(
        F.col("account_id").alias("p_account_id"), "price_unlock").distinct()
    j = prices.join(cum, (prices["p_account_id"] == cum["account_id"]) & (cum["cum"] > prices["price_unlock"]))
    return j.groupBy(F.col("p_account_id").alias("account_id"), "price_unlock").agg(
        F.min("effective_date").alias("unlocked_on"))


def _with_paid_and_unlock(book: LoanBook, lo: DataFrame, policy: Policy) -> DataFrame:
    """Attach lifetime_paid (0 if none) and unlocked_on to loan rows ``lo``. Both read
    the clean per-day collections, stored once for the two uses."""
    book = with_clean_days(book, policy)
    totals = account_paid_totals(book, policy).withColumnRenamed("account_id", "t_account_id")
    unlock = unlock_dates(book, lo, policy).withColumnRenamed("account_id", "u_account_id").withColumnRenamed(
        "price_unlock", "u_price")
    j = lo.join(totals, lo["account_id"] == totals["t_account_id"], "left").join(
        unlock, (F.col("account_id") == F.col("u_account_id")) & (F.col("price_unlock") == F.col("u_price")), "left")
    return j.withColumn("lifetime_paid", F.coalesce("lifetime_paid", F.lit(0).cast("bigint"))).drop(
        "t_account_id", "u_account_id", "u_price")


def account_lifecycle(book: LoanBook, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``account_id, initial_period_end, lifetime_paid, unlocked_on`` per loan:
    end of the down-payment period, all clean money paid, and the unlock day."""
    lo = loan_terms_base(book, "registration_date")
    j = _with_paid_and_unlock(book, lo, policy)
    return j.select("account_id",
                    F.date_add(F.to_date("registration_date"), F.col("dp_days")).alias("initial_period_end"),
                    "lifetime_paid", "unlocked_on")


def _lifecycle_sql(extra: str = "") -> str:
    return f"""
WITH cp AS ({CLEAN_PAYMENTS_SQL}),
run AS (SELECT account_id, effective_date,
               sum(base_amount) OVER (PARTITION BY account_id ORDER BY effective_date, payment_id
                                      ROWS UNBOUNDED PRECEDING) AS cum FROM cp),
tot AS (SELECT account_id, sum(base_amount) AS paid FROM cp GROUP BY account_id),
lo AS (SELECT a.id AS account_id, a.registration_date, b.price_unlock,
              {days_sql('b.down_payment_period')} AS d, {days_sql('a.nominal_term')} AS t
       FROM accounts a JOIN billings b ON a.billing_id = b.id)
SELECT lo.account_id, CAST(CAST(lo.registration_date AS DATE) + lo.d AS DATE) AS initial_period_end,
       CAST(coalesce(tot.paid, 0) AS BIGINT) AS lifetime_paid,
       (SELECT min(run.effective_date) FROM run WHERE run.account_id = lo.account_id
         AND run.cum > lo.price_unlock) AS unlocked_on{extra}
FROM lo LEFT JOIN tot ON lo.account_id = tot.account_id
"""


ACCOUNT_LIFECYCLE_SQL = _lifecycle_sql()


def days_to_unlock(book: LoanBook, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``term_days, loans, q1, median, q3``: days from registration to unlock of the
    unlocked loans, per term. Quartiles are exact (the smallest x with at least 25%,
    50%, 75% of values <= x), read from a per-term histogram of day counts, so no
    group ever holds raw loan rows."""
    lo = loan_terms_base(book, "registration_date")
    j = _with_paid_and_unlock(book, lo, policy).where(
        F.col("unlocked_on").isNotNull() & F.col("registration_date").isNotNull())
    x = F.datediff("unlocked_on", F.to_date("registration_date"))
    hist = j.groupBy("term_days", x.alias("x")).agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("term_days").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.select("term_days", "x", "c", F.sum("c").over(w).alias("cum"),
                      F.sum("c").over(Window.partitionBy("term_days")).alias("n"))
    return cum.groupBy("term_days").agg(
        F.first("n").alias("loans"),
        F.min(F.when(F.col("cum") * 4 >= F.col("n"), F.col("x"))).cast("int").alias("q1"),
        F.min(F.when(F.col("cum") * 2 >= F.col("n"), F.col("x"))).cast("int").alias("median"),
        F.min(F.when(F.col("cum") * 4 >= F.col("n") * 3, F.col("x"))).cast("int").alias("q3"),
    )


DAYS_TO_UNLOCK_SQL = f"""
WITH lc AS ({_lifecycle_sql(", lo.t, lo.registration_date")}),
x AS (SELECT t AS term_days, datediff('day', CAST(registration_date AS DATE), unlocked_on) AS x FROM lc
      WHERE unlocked_on IS NOT NULL AND registration_date IS NOT NULL),
r AS (SELECT term_days, x, row_number() OVER (PARTITION BY term_days ORDER BY x) AS rn,
             count(*) OVER (PARTITION BY term_days) AS n FROM x)
SELECT term_days, CAST(max(n) AS BIGINT) AS loans,
       CAST(min(x) FILTER (WHERE rn * 4 >= n) AS INTEGER) AS q1,
       CAST(min(x) FILTER (WHERE rn * 2 >= n) AS INTEGER) AS median,
       CAST(min(x) FILTER (WHERE rn * 4 >= 3 * n) AS INTEGER) AS q3
FROM r GROUP BY term_days
"""


def unlock_survival(book: LoanBook, as_of: dt.date | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``term_days, age_days, at_risk, unlocked, unlocked_share``: how many loans have unlocked by
    each age, per term.

    Loans that are still running at ``as_of`` count up to their present age (the Kaplan-Meier
    estimate). Leaving them out, as ``days_to_unlock`` does, would make loans look faster than
    they are. Loans are counted per term and age first, so the running totals only see one row
    for each age."""
    as_of = as_of or policy.as_of
    registered = F.to_date("registration_date")
    lo = loan_terms_base(book, "registration_date").where(F.col("price_unlock").isNotNull() & (registered <= lit_date(as_of)))
    done = F.coalesce(F.col("unlocked_on") <= lit_date(as_of), F.lit(False))
    age = F.greatest(F.datediff(F.when(done, F.col("unlocked_on")).otherwise(lit_date(as_of)), registered), F.lit(0))
    ages = _with_paid_and_unlock(book, lo, policy).groupBy("term_days", age.alias("age_days")).agg(
        F.count("*").alias("loans"), F.count_if(done).alias("unlocked"))
    by_age = Window.partitionBy("term_days").orderBy("age_days")
    at_risk = F.sum("loans").over(by_age.rowsBetween(0, Window.unboundedFollowing))
    still_locked = F.product(1 - F.col("unlocked") / F.col("at_risk")).over(by_age.rowsBetween(Window.unboundedPreceding, 0))
    return ages.withColumn("at_risk", at_risk).withColumn("unlocked_share", 1 - still_locked).where("unlocked > 0").select(
        "term_days", "age_days", "at_risk", "unlocked", "unlocked_share")


UNLOCK_SURVIVAL_SQL = f"""
WITH lc AS ({_lifecycle_sql(", lo.t, lo.registration_date, lo.price_unlock")}),
x AS (SELECT t, coalesce(unlocked_on <= DATE '2023-08-31', false) AS done,
             greatest(datediff('day', CAST(registration_date AS DATE),
                               CASE WHEN unlocked_on <= DATE '2023-08-31' THEN unlocked_on ELSE DATE '2023-08-31' END), 0) AS age
      FROM lc WHERE price_unlock IS NOT NULL AND CAST(registration_date AS DATE) <= DATE '2023-08-31'),
steps AS (SELECT d.t, d.age, d.unlocked,
                 (SELECT count(*) FROM x WHERE x.t IS NOT DISTINCT FROM d.t AND x.age >= d.age) AS at_risk
          FROM (SELECT t, age, count(*) AS unlocked FROM x WHERE done GROUP BY 1, 2) d)
SELECT CAST(t AS INTEGER) AS term_days, CAST(age AS INTEGER) AS age_days, at_risk, unlocked,
       1 - (SELECT product(1 - p.unlocked / p.at_risk) FROM steps p WHERE p.t IS NOT DISTINCT FROM s.t AND p.age <= s.age)
         AS unlocked_share
FROM steps s
"""


def loan_balances(book: LoanBook, as_of: dt.date, policy: Policy = DEFAULT_POLICY,
                  *loan_cols: str, days: DataFrame | None = None) -> DataFrame:
    """``account_id, <loan_cols>, price_unlock, term_days, paid_to_date, due_to_date,
    last_paid`` per dated, priced, termed loan registered by ``as_of``.

    Clean money is summed per account before it meets the loans, so the join is
    many-to-one and a pooled account arrives as a single row. ``days`` is the money paid per
    account and day; by default each payment counts once for every accounts row of its id."""
    asof = lit_date(as_of)
    lo = _dated_loans(book, *loan_cols).where(F.col("reg_date") <= asof)
    days = clean_payment_days(book, policy) if days is None else days
    paid = days.where(F.col("effective_date") <= asof).groupBy(
        F.col("account_id").alias("p_account_id")).agg(
        F.sum("paid").alias("paid"), F.max("effective_date").alias("last_paid"))
    j = lo.join(paid, lo["account_id"] == paid["p_account_id"], "left")
    due = (due_cents(F.col("price_unlock"), F.col("term_days"), F.col("reg_date"), asof)
           / F.lit(100)).cast(T.DecimalType(38, 2))
    return j.select("account_id", *loan_cols, "price_unlock", "term_days",
                    F.coalesce(F.col("paid"), F.lit(0).cast("bigint")).alias("paid_to_date"),
                    due.alias("due_to_date"), "last_paid")


def arrears_expr() -> F.Column:
    """Money due by the terms but not yet paid, never below zero."""
    return F.greatest(F.col("due_to_date") - F.col("paid_to_date"), F.lit(0)).cast(T.DecimalType(38, 2))


def outstanding_expr() -> F.Column:
    """Price not yet paid, never below zero."""
    return F.greatest(F.col("price_unlock") - F.col("paid_to_date"), F.lit(0)).cast("bigint")


def account_balance_as_of(book: LoanBook, as_of: dt.date | None = None,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``account_id, paid_to_date, due_to_date, arrears, outstanding,
    days_since_payment`` per dated, priced, termed loan registered by ``as_of``.
    Due to date is straight-line over the term, in currency units truncated to
    cents."""
    as_of = as_of or policy.as_of
    return loan_balances(book, as_of, policy).select(
        "account_id", "paid_to_date", "due_to_date", arrears_expr().alias("arrears"),
        outstanding_expr().alias("outstanding"),
        F.datediff(lit_date(as_of), F.col("last_paid")).alias("days_since_payment"),
    )


ACCOUNT_BALANCE_AS_OF_SQL = f"""
WITH lo AS (
  SELECT a.id AS account_id, CAST(a.registration_date AS DATE) AS r, b.price_unlock AS price,
         {days_sql('a.nominal_term')} AS t
  FROM accounts a JOIN billings b ON a.billing_id = b.id
  WHERE a.registration_date IS NOT NULL AND b.price_unlock IS NOT NULL AND {days_sql('a.nominal_term')} > 0
    AND CAST(a.registration_date AS DATE) <= DATE '2023-08-31'),
cp AS ({CLEAN_PAYMENTS_SQL}),
p AS (SELECT account_id, sum(base_amount) AS paid, max(effective_date) AS last_paid FROM cp
      WHERE effective_date <= DATE '2023-08-31' GROUP BY account_id),
b AS (SELECT lo.account_id, CAST(coalesce(p.paid, 0) AS BIGINT) AS paid_to_date,
             CAST(((CAST(lo.price AS HUGEINT) * 100 * least(lo.t, datediff('day', lo.r, DATE '2023-08-31'))) // lo.t) / 100.0
                  AS DECIMAL(38,2)) AS due_to_date, lo.price, p.last_paid
      FROM lo LEFT JOIN p ON lo.account_id = p.account_id)
SELECT account_id, paid_to_date, due_to_date,
       CAST(greatest(due_to_date - paid_to_date, 0) AS DECIMAL(38,2)) AS arrears,
       CAST(greatest(price - paid_to_date, 0) AS BIGINT) AS outstanding,
       CAST(datediff('day', last_paid, DATE '2023-08-31') AS INTEGER) AS days_since_payment
FROM b
"""


def vintage_collection_curve(book: LoanBook, as_of: dt.date | None = None,
                             policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``cohort, months_on_book, loans, price_total, collected, collected_share``:
    for each registration-month cohort, the share of its loan value collected by the
    end of each month on book (capped at ``as_of``).

    Payments are summed per (account, month) first; each (loan, payment month) pair
    adds to the later of cohort and payment month, and a running sum per cohort over
    at most a few dozen month rows gives the curve."""
    as_of = as_of or policy.as_of
    asof = lit_date(as_of)
    asof_month = F.trunc(asof, "month")
    lo = loan_terms_base(book, "registration_date").where(
        F.col("registration_date").isNotNull() & F.col("price_unlock").isNotNull()
        & (F.to_date("registration_date") <= asof)).withColumn(
        "cohort", F.trunc(F.to_date("registration_date"), "month"))
    cohorts = lo.groupBy("cohort").agg(F.count(F.lit(1)).alias("loans"), F.sum("price_unlock").alias("price_total"))
    grid = cohorts.select("cohort", "loans", "price_total", F.explode(
        F.sequence(F.lit(0), F.months_between(asof_month, "cohort").cast("int"))).alias("months_on_book"))
    per_month = _paid_months_to(book, as_of, policy)
    pairs = lo.select(F.col("account_id").alias("l_account_id"), "cohort").join(
        per_month, F.col("l_account_id") == per_month["account_id"])
    inc = pairs.groupBy("cohort", F.months_between(F.greatest("cohort", "pay_month"), "cohort").cast("int").alias(
        "months_on_book")).agg(F.sum("paid").alias("inc"))
    j = grid.join(inc, ["cohort", "months_on_book"], "left")
    w = Window.partitionBy("cohort").orderBy("months_on_book").rowsBetween(Window.unboundedPreceding, 0)
    collected = F.coalesce(F.sum("inc").over(w), F.lit(0).cast("bigint"))
    out = j.select("cohort", F.col("months_on_book").cast("int").alias("months_on_book"), "loans", "price_total",
                   collected.alias("collected"))
    return out.withColumn("collected_share", F.try_divide(
        F.col("collected").cast("double"), F.nullif(F.col("price_total"), F.lit(0)).cast("double")))


VINTAGE_COLLECTION_CURVE_SQL = f"""
WITH lo AS (
  SELECT a.id AS account_id, CAST(date_trunc('month', a.registration_date) AS DATE) AS cohort, b.price_unlock AS price
  FROM accounts a JOIN billings b ON a.billing_id = b.id
  WHERE a.registration_date IS NOT NULL AND b.price_unlock IS NOT NULL
    AND CAST(a.registration_date AS DATE) <= DATE '2023-08-31'),
c AS (SELECT cohort, count(*) AS loans, sum(price) AS price_total FROM lo GROUP BY cohort),
g AS (SELECT cohort, loans, price_total,
             unnest(generate_series(0, CAST(datediff('month', cohort, DATE '2023-08-01') AS BIGINT))) AS k FROM c),
ge AS (SELECT *, least(CAST(last_day(cohort + to_months(CAST(k AS INTEGER))) AS DATE), DATE '2023-08-31') AS e FROM g),
cp AS ({CLEAN_PAYMENTS_SQL}),
coll AS (SELECT ge.cohort, ge.k, sum(cp.base_amount) AS collected
         FROM ge JOIN lo ON lo.cohort = ge.cohort JOIN cp ON cp.account_id = lo.account_id AND cp.effective_date <= ge.e
         GROUP BY 1, 2)
SELECT ge.cohort, CAST(ge.k AS INTEGER) AS months_on_book, CAST(ge.loans AS BIGINT) AS loans,
       CAST(ge.price_total AS BIGINT) AS price_total, CAST(coalesce(coll.collected, 0) AS BIGINT) AS collected,
       CAST(coalesce(coll.collected, 0) AS DOUBLE) / NULLIF(CAST(ge.price_total AS DOUBLE), 0) AS collected_share
FROM ge LEFT JOIN coll ON ge.cohort = coll.cohort AND ge.k = coll.k
"""
