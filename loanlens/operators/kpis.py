"""The two portfolio KPIs, each in two forms.

* ``upfront_matched_collection_rate`` and ``payment_timeliness`` reproduce the
  original report queries exactly, quirks included: the collection rate keeps only
  receipts whose amount equals some loan's upfront price and compares collections
  with installments by *sale* month; the timeliness query labels every payment that
  differs from the upfront price.
* ``overall_collection_rate`` (OCR) and ``first_payment_on_time`` (FPOT) compute the
  KPIs as the book defines them: money paid to date over money due to date by the
  terms, and whether each loan's first installment after the down payment arrived by
  its due date and covered at least one day.

Dated KPIs take ``as_of`` explicitly and never read the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.book import LoanBook, account_copies, clean_amounts, loan_terms_base, payment_receipts
from loanlens.functions.expressions import (
    base_amount,
    base_sql,
    days_sql,
    in_fiscal_years,
    lit_date,
    month_name,
    month_start,
    valid_amount,
)
from loanlens.operators.terms import first_installment_sql, loan_terms
from loanlens.policy import DEFAULT_POLICY, Policy

# --- the report queries as written -----------------------------------------------------


def payment_timeliness(book: LoanBook, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``account_id, first_installment_amount, first_payment_date,
    first_payment_status`` for every paid row whose receipt amount differs from the
    loan's upfront price. No cleaning: negative and 1900 receipts stay, the
    down-payment flag is ignored, a missing date is 'Late'.

    Row-level output: the join of payment rows to loan terms is keyed by account, and
    adaptive execution splits the pooled account's partition across tasks."""
    pr = payment_receipts(book, None, policy).select(
        "account_id", "amount", F.to_date("effective_when").alias("paid_on"))
    lt = loan_terms(book, policy=policy).select(
        F.col("account_id").alias("l_account_id"), "price_upfront", "first_installment", "first_payment_date")
    j = pr.join(lt, pr["account_id"] == lt["l_account_id"]).where(F.col("amount") != F.col("price_upfront"))
    status = F.when(F.col("paid_on") <= F.col("first_payment_date"), F.lit("On time")).otherwise(F.lit("Late"))
    return j.select("account_id", F.col("first_installment").alias("first_installment_amount"),
                    "first_payment_date", status.alias("first_payment_status"))


PAYMENT_TIMELINESS_SQL = f"""
SELECT a.id AS account_id, {first_installment_sql('a', 'b')} AS first_installment_amount,
       CAST(CAST(b.created_when AS DATE) + INTERVAL 30 DAY AS DATE) AS first_payment_date,
       CASE WHEN CAST(r.effective_when AS DATE) <= CAST(CAST(b.created_when AS DATE) + INTERVAL 30 DAY AS DATE)
            THEN 'On time' ELSE 'Late' END AS first_payment_status
FROM payments p JOIN receipts r ON p.receipt_id = r.id JOIN accounts a ON p.account_id = a.id
JOIN billings b ON a.billing_id = b.id
WHERE r.amount <> b.price_upfront
"""


def timeliness_share(book: LoanBook, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``status, payments, share`` over the rows of :func:`payment_timeliness`."""
    counts = payment_timeliness(book, policy).groupBy(F.col("first_payment_status").alias("status")).agg(
        F.count(F.lit(1)).alias("payments"))
    # At most two rows reach this window.
    total = F.sum("payments").over(Window.partitionBy())
    return counts.select("status", "payments", (F.col("payments") / total).alias("share"))


TIMELINESS_SHARE_SQL = f"""
WITH t AS ({PAYMENT_TIMELINESS_SQL})
SELECT first_payment_status AS status, CAST(count(*) AS BIGINT) AS payments,
       count(*) / (SELECT count(*) FROM t) AS share
FROM t GROUP BY 1
"""


def upfront_matched_collection_rate(book: LoanBook, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``year, month, collection_rate`` as the original collection-rate query computes
    it.

    Collections keep fiscal-year receipts with valid amounts, minus every receipt id
    that some receipt row holds with an amount outside the set of upfront prices
    (nothing is removed when any upfront price is null). Receipts are marked and
    sifted by id first, so only the kept ones, about the down payments, meet the
    payments. Dues sum each loan's first installment by sale month; dues are
    right-joined to collections, so a due month without collections gives an all-null
    row."""
    upfronts = book.billings.where(F.col("price_upfront").isNotNull()).select("price_upfront").distinct()
    any_null_upfront = book.billings.agg(F.count_if(F.col("price_upfront").isNull()) > 0).scalar()
    marked = book.receipts.where(F.col("id").isNotNull()).join(upfronts, F.col("amount") == F.col("price_upfront"), "left")
    outside = F.col("amount").isNotNull() & F.col("price_upfront").isNull()
    excluded = F.max(outside).over(Window.partitionBy("id")) & ~any_null_upfront
    kept = marked.select("id", "amount", "currency", "effective_when", excluded.alias("excluded")).where(
        ~F.col("excluded") & valid_amount("amount") & in_fiscal_years("effective_when", policy))
    coll = book.payments.select("receipt_id").join(kept, F.col("receipt_id") == F.col("id")).groupBy(
        month_start("effective_when").alias("c_month")).agg(
        F.sum(base_amount("amount", "currency", "effective_when", policy)).alias("collection"))
    lt = loan_terms(book, policy=policy)
    due = lt.groupBy(month_start("billing_created").alias("d_month")).agg(
        F.sum("first_installment").alias("due"))
    j = due.join(coll, due["d_month"] == coll["c_month"], "left").select(
        "collection", "due", F.year("c_month").alias("year"), month_name("c_month").alias("month"),
        F.month("d_month").alias("month_num")).distinct()
    rate = F.bround(F.try_divide(F.col("collection").cast("double"), F.col("due").cast("double")), 0)
    return j.orderBy(F.col("year").asc_nulls_last(), F.col("month_num").asc_nulls_last()).select(
        "year", "month", rate.alias("collection_rate"))


UPFRONT_MATCHED_COLLECTION_RATE_SQL = f"""
WITH coll AS (
  SELECT year(r.effective_when) AS y, month(r.effective_when) AS mn,
         sum({base_sql('r.amount', 'r.currency', 'r.effective_when')}) AS collection
  FROM payments p JOIN receipts r ON p.receipt_id = r.id
  WHERE r.amount >= 0 AND year(r.effective_when) IN (2022, 2023)
    AND r.id NOT IN (SELECT p2.receipt_id FROM payments p2 JOIN receipts r2 ON p2.receipt_id = r2.id
                     WHERE r2.amount NOT IN (SELECT price_upfront FROM billings))
  GROUP BY 1, 2),
due AS (SELECT year(b.created_when) AS y, month(b.created_when) AS mn, sum({first_installment_sql('a', 'b')}) AS due
        FROM accounts a JOIN billings b ON a.billing_id = b.id GROUP BY 1, 2),
agg AS (SELECT DISTINCT coll.collection, due.due, coll.y AS year,
               CASE WHEN coll.y IS NOT NULL THEN rpad(strftime(make_date(coll.y, coll.mn, 1), '%B'), 9, ' ') END AS month,
               due.mn AS month_num
        FROM coll RIGHT JOIN due ON coll.y = due.y AND coll.mn = due.mn)
SELECT CAST(year AS INTEGER) AS year, month,
       round_even(CAST(collection AS DOUBLE) / NULLIF(CAST(due AS DOUBLE), 0), 0) AS collection_rate
FROM agg
"""


# --- the KPIs as defined ---------------------------------------------------------------


def clean_payments(book: LoanBook, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The reusable clean-payments table (see :func:`loanlens.book.clean_payments`)."""
    from loanlens.book import clean_payments as _clean
    return _clean(book, policy)


CLEAN_PAYMENTS_SQL = f"""
SELECT p.id AS payment_id, a.id AS account_id, r.id AS receipt_id,
       CAST(r.effective_when AS DATE) AS effective_date,
       {base_sql('r.amount', 'r.currency', 'r.effective_when')} AS base_amount, p.is_down_payment
FROM payments p JOIN accounts a ON p.account_id = a.id JOIN receipts r ON p.receipt_id = r.id
WHERE r.amount >= 0 AND year(r.effective_when) IN (2022, 2023)
"""


# Clean money per payment and receipt, before any join with accounts: an account that is
# stored twice still paid once.
ACCOUNT_MONEY_SQL = f"""
SELECT p.account_id, CAST(r.effective_when AS DATE) AS effective_date,
       {base_sql('r.amount', 'r.currency', 'r.effective_when')} AS base_amount
FROM payments p JOIN receipts r ON p.receipt_id = r.id
WHERE r.amount >= 0 AND year(r.effective_when) IN (2022, 2023)
"""


def _dated_loans(book: LoanBook, *cols: str) -> DataFrame:
    """Loans with a registration date, a price and a positive term: ``account_id,
    reg_date, price_unlock, term_days`` plus ``cols``."""
    lo = loan_terms_base(book, "registration_date", *cols)
    return lo.where(F.col("registration_date").isNotNull() & F.col("price_unlock").isNotNull()
                    & (F.col("term_days") > 0)).withColumn("reg_date", F.to_date("registration_date"))


def due_cents(price: F.Column, term: F.Column, reg: F.Column, end: F.Column) -> F.Column:
    """Amount due by ``end`` in cents, straight-line over the term:
    ``(price × 100 × min(T, days from reg to end)) div T``."""
    elapsed = F.least(term, F.datediff(end, reg))
    num = price.cast(T.DecimalType(38, 0)) * F.lit(100) * elapsed.cast(T.DecimalType(38, 0))
    return F.floor(num / term.cast(T.DecimalType(38, 0))).cast(T.DecimalType(38, 0))


def _month_end(m: F.Column, as_of: dt.date) -> F.Column:
    return F.least(F.last_day(m), lit_date(as_of))


def _paid_months_to(book: LoanBook, as_of: dt.date, policy: Policy) -> DataFrame:
    """``account_id, pay_month, paid``: clean money per account and month, up to
    ``as_of`` (the receipt-date cut reaches the scan), weighted by repeated accounts
    rows."""
    per = clean_amounts(book, policy).where(F.col("effective_date") <= lit_date(as_of)).groupBy(
        "account_id", F.trunc("effective_date", "month").alias("pay_month")).agg(
        F.sum("paid").alias("paid"))
    return per.join(account_copies(book), "account_id").select(
        "account_id", "pay_month", (F.col("paid") * F.col("copies")).alias("paid"))


def _money_by_month(book: LoanBook, as_of: dt.date, policy: Policy) -> DataFrame:
    """``month, due_cents, paid``: what each month up to ``as_of`` adds to the money due and
    paid of all loans registered by then.

    A loan is expanded over the months of its own term, since the amount due stops growing
    after it, and over the months in which its account paid. A payment from before the
    registration adds to the registration month. Payments are summed per account and month
    before they meet the loans, so a pooled account brings a few dozen entries; a loan that
    is stored twice counts twice on both sides."""
    asof = lit_date(as_of)
    per_month = clean_amounts(book, policy).where(F.col("effective_date") <= asof).groupBy(
        "account_id", F.trunc("effective_date", "month").alias("month")).agg(F.sum("paid").alias("paid"))
    payers = per_month.groupBy(F.col("account_id").alias("payer")).agg(
        F.collect_list(F.struct("month", "paid")).alias("paid_months"))
    lo = _dated_loans(book).where(F.col("reg_date") <= asof).withColumn("reg_month", F.trunc("reg_date", "month"))
    lo = lo.join(payers, lo["account_id"] == payers["payer"], "left")

    # One entry for each month of the term, without an amount, and one for each month with payments.
    entry = lambda month, paid: F.struct(month.alias("month"), paid.alias("paid"))
    last = F.least(F.trunc(asof, "month"), F.trunc(F.date_add("reg_date", F.col("term_days")), "month"))
    due = F.transform(F.sequence("reg_month", last, F.expr("INTERVAL 1 MONTH")), lambda month: entry(month, F.lit(None).cast("bigint")))
    paid = F.coalesce("paid_months", F.array().cast("array<struct<month: date, paid: bigint>>"))
    months = lo.select("reg_date", "reg_month", "price_unlock", "term_days", F.explode(F.concat(due, paid)).alias("x")).select(
        "reg_date", "reg_month", "price_unlock", "term_days", "x.month", "x.paid")

    def due_by(end: F.Column) -> F.Column:
        return due_cents(F.col("price_unlock"), F.col("term_days"), F.col("reg_date"), end)

    before = F.when(F.col("month") > F.col("reg_month"), due_by(F.date_sub("month", 1))).otherwise(0)
    grown = F.when(F.col("paid").isNull(), due_by(_month_end(F.col("month"), as_of)) - before)
    return months.groupBy(F.greatest("reg_month", "month").alias("month")).agg(
        F.coalesce(F.sum(grown), F.lit(0)).alias("due_cents"), F.coalesce(F.sum("paid"), F.lit(0)).alias("paid"))


def overall_collection_rate(book: LoanBook, as_of: dt.date | None = None,
                            policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``month, paid_to_date, due_to_date, ocr`` at each month end (capped at
    ``as_of``) from the earliest registration month of a dated, priced, termed loan.
    A payment counts once for each of its account's loans, however often accounts
    holds the id."""
    as_of = as_of or policy.as_of
    # One row per month reaches this window. Months without any change repeat the last amounts.
    w = Window.orderBy("month")
    following = F.coalesce(F.lead("month").over(w), F.add_months(F.trunc(lit_date(as_of), "month"), 1))
    sums = _money_by_month(book, as_of, policy).select(
        "month", following.alias("following"), F.sum("paid").over(w).alias("paid_to_date"),
        (F.sum("due_cents").over(w) / F.lit(100)).cast(T.DecimalType(38, 2)).alias("due_to_date"))
    return sums.select(
        F.explode(F.sequence("month", F.add_months("following", -1), F.expr("INTERVAL 1 MONTH"))).alias("month"),
        "paid_to_date", "due_to_date",
        F.try_divide(F.col("paid_to_date").cast("double"),
                     F.nullif(F.col("due_to_date"), F.lit(0)).cast("double")).alias("ocr"))


def first_candidates(book: LoanBook, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``c_account_id, first``: per account, the earliest clean non-down payment by
    (date, payment id, amount) as a struct ``(d, pid, amt)``. A ``min`` over a struct
    is combined map-side, so the pooled account never forms one large group."""
    return (
        clean_amounts(book, policy).where(F.col("first").isNotNull())
        .groupBy(F.col("account_id").alias("c_account_id"))
        .agg(F.min("first").alias("first"))
    )


def fpot_expr(as_of: dt.date) -> F.Column:
    """FPOT of a loan row holding ``due_date, term_days, price_unlock`` and the
    account's ``first`` candidate struct (null when there is none)."""
    t, price = F.col("term_days"), F.col("price_unlock")
    return (
        F.when(F.col("due_date").isNull() | t.isNull() | price.isNull() | (t == 0)
               | (F.col("due_date") > lit_date(as_of)), F.lit(None).cast("boolean"))
        .when(F.col("first").isNull(), F.lit(False))
        .otherwise((F.col("first.d") <= F.col("due_date"))
                   & (F.col("first.amt").cast(T.DecimalType(38, 0)) * t >= price))
    )


def first_payment_on_time(book: LoanBook, as_of: dt.date | None = None,
                          policy: Policy = DEFAULT_POLICY, loan_cols: tuple[str, ...] = ()) -> DataFrame:
    """``account_id, due_date, fpot`` per loan.

    due_date = registration date + down-payment days. fpot is true when the
    account's first clean non-down payment arrived by the due date and
    ``amount × T >= price_unlock`` (it covers a day); false with no candidate; null
    when due date, term or price is unknown, T = 0, or the due date is after
    ``as_of``."""
    as_of = as_of or policy.as_of
    first = first_candidates(book, policy)
    lo = loan_terms_base(book, "registration_date", *loan_cols)
    lo = lo.withColumn("due_date", F.date_add(F.to_date("registration_date"), F.col("dp_days")))
    j = lo.join(first, lo["account_id"] == first["c_account_id"], "left")
    return j.select("account_id", "due_date", fpot_expr(as_of).alias("fpot"), *loan_cols)


def price_effect_on_first_payment(book: LoanBook, as_of: dt.date | None = None,
                                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``loans, groups, effect, std_error``: by how much the share of first payments on time
    changes with 1,000 currency units of loan price, among loans of the same merchant and month
    of registration (a regression with fixed effects).

    A group only enters through the sums of its prices, outcomes and products. They are whole
    numbers, so they are exact and a large merchant's loans are added up where they lie."""
    as_of = as_of or policy.as_of
    first = first_candidates(book, policy)
    lo = loan_terms_base(book, "registration_date", "organization_id")
    lo = lo.withColumn("due_date", F.date_add(F.to_date("registration_date"), F.col("dp_days")))
    rows = lo.join(first, lo["account_id"] == first["c_account_id"], "left").select(
        "organization_id", month_start("registration_date").alias("month"), F.col("price_unlock").cast("decimal(18,0)").alias("x"),
        fpot_expr(as_of).cast("int").alias("y")).where(F.col("y").isNotNull())
    groups = rows.groupBy("organization_id", "month").agg(
        F.count("*").alias("n"), F.sum("x").alias("x"), F.sum("y").alias("y"), F.sum(F.col("x") * F.col("x")).alias("xx"),
        F.sum(F.col("x") * F.col("y")).alias("xy"))

    def within(product: str, a: str, b: str) -> F.Column:
        """The sum of products of deviations from the group's means, times n."""
        whole = lambda c: F.col(c).cast("decimal(38,0)")
        return F.sum((whole("n") * whole(product) - whole(a) * whole(b)).cast("double") / F.col("n"))

    sums = groups.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("loans"), F.count("*").alias("groups"), (within("xx", "x", "x") / 1e6).alias("uu"),
                      (within("xy", "x", "y") / 1e3).alias("uv"), within("y", "y", "y").alias("vv"))
    effect = F.when(F.col("uu") > 0, F.col("uv") / F.col("uu"))
    freedom = F.col("loans") - F.col("groups") - 1
    rest = F.greatest(F.col("vv") - effect * F.col("uv"), F.lit(0.0))
    return sums.select("loans", "groups", effect.alias("effect"),
                       F.when((freedom > 0) & (F.col("uu") > 0), F.sqrt(rest / (freedom * F.col("uu")))).alias("std_error"))


def _first_payment_sql(more: str = "") -> str:
    return f"""
WITH lo AS (
  SELECT a.id AS account_id, CAST(CAST(a.registration_date AS DATE) + {days_sql('b.down_payment_period')} AS DATE) AS due_date,
         {days_sql('a.nominal_term')} AS t, b.price_unlock AS price,
         a.organization_id AS merchant_id, a.registration_date
  FROM accounts a JOIN billings b ON a.billing_id = b.id),
cp AS ({CLEAN_PAYMENTS_SQL}),
firsts AS (
  SELECT account_id, effective_date, base_amount FROM (
    SELECT account_id, effective_date, base_amount,
           row_number() OVER (PARTITION BY account_id ORDER BY effective_date, payment_id, base_amount) AS rn
    FROM cp WHERE NOT coalesce(is_down_payment, false)) WHERE rn = 1)
SELECT lo.account_id, lo.due_date,
  CASE WHEN lo.due_date IS NULL OR lo.t IS NULL OR lo.price IS NULL OR lo.t = 0 OR lo.due_date > DATE '2023-08-31' THEN NULL
       WHEN f.account_id IS NULL THEN false
       ELSE f.effective_date <= lo.due_date AND f.base_amount * lo.t >= lo.price END AS fpot{more}
FROM lo LEFT JOIN firsts f ON lo.account_id = f.account_id
"""


FIRST_PAYMENT_ON_TIME_SQL = _first_payment_sql()

PRICE_EFFECT_ON_FIRST_PAYMENT_SQL = f"""
WITH l AS (SELECT merchant_id, date_trunc('month', registration_date) AS month, price / 1000 AS x, CAST(fpot AS INTEGER) AS y
           FROM ({_first_payment_sql(", lo.merchant_id, lo.registration_date, lo.price")}) WHERE fpot IS NOT NULL),
d AS (SELECT x - avg(x) OVER w AS u, y - avg(y) OVER w AS v FROM l WINDOW w AS (PARTITION BY merchant_id, month)),
e AS (SELECT sum(u * v) / sum(u * u) AS effect, sum(u * u) AS uu FROM d),
n AS (SELECT count(*) AS loans, (SELECT count(*) FROM (SELECT DISTINCT merchant_id, month FROM l)) AS groups FROM l)
SELECT n.loans, n.groups, e.effect,
       sqrt((SELECT sum((v - e.effect * u) ** 2) FROM d) / ((n.loans - n.groups - 1) * e.uu)) AS std_error
FROM n, e
"""

OVERALL_COLLECTION_RATE_SQL = f"""
WITH lo AS (
  SELECT a.id AS account_id, CAST(a.registration_date AS DATE) AS r, b.price_unlock AS price,
         {days_sql('a.nominal_term')} AS t
  FROM accounts a JOIN billings b ON a.billing_id = b.id
  WHERE a.registration_date IS NOT NULL AND b.price_unlock IS NOT NULL AND {days_sql('a.nominal_term')} > 0),
months AS (
  SELECT CAST(m AS DATE) AS month, least(CAST(last_day(m) AS DATE), DATE '2023-08-31') AS e
  FROM (SELECT unnest(generate_series(CAST(date_trunc('month', min(r)) AS TIMESTAMP), TIMESTAMP '2023-08-01',
                                      INTERVAL 1 MONTH)) AS m FROM lo)),
cp AS ({ACCOUNT_MONEY_SQL}),
due AS (
  SELECT m.month, sum((CAST(lo.price AS HUGEINT) * 100 * least(lo.t, datediff('day', lo.r, m.e))) // lo.t) AS cents
  FROM months m JOIN lo ON lo.r <= m.e GROUP BY m.month),
paid AS (
  SELECT m.month, sum(cp.base_amount) AS paid
  FROM months m JOIN lo ON lo.r <= m.e JOIN cp ON cp.account_id = lo.account_id AND cp.effective_date <= m.e
  GROUP BY m.month)
SELECT months.month, CAST(coalesce(paid.paid, 0) AS BIGINT) AS paid_to_date,
       CAST(coalesce(due.cents, 0) / 100.0 AS DECIMAL(38,2)) AS due_to_date,
       CAST(coalesce(paid.paid, 0) AS DOUBLE) / NULLIF(CAST(coalesce(due.cents, 0) AS DOUBLE) / 100.0, 0) AS ocr
FROM months LEFT JOIN due ON months.month = due.month LEFT JOIN paid ON months.month = paid.month
"""
