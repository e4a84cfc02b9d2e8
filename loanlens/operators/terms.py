"""Loan terms derived from the price rules: principal, down-payment interest, amount
due, installments, first installment and due dates.

The arithmetic is exact. Interest uses the fixed daily rate 0.00013698630136986301
times ``P × d`` held as ``decimal(17,0)``, which Spark multiplies into an exact
``decimal(38,20)``; a wider operand would make Spark drop fraction digits. Interest
and amount due round half away from zero, the installment rounds half to even.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.book import LoanBook, loan_terms_base, loans
from loanlens.functions.expressions import days_in_month, days_sql, duration_days
from loanlens.policy import DEFAULT_POLICY, Policy

_D17 = T.DecimalType(17, 0)


def principal(price_unlock: Column, price_upfront: Column) -> Column:
    return price_unlock - price_upfront


def interest_exact(p: Column, d: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Unrounded interest ``P × d × daily rate`` as an exact decimal(38,20). A product
    ``P × d`` of more than 17 digits is an error rather than a missing interest."""
    rate = F.lit(policy.daily_interest).cast(T.DecimalType(20, 20))
    return (p.cast(T.DecimalType(20, 0)) * d.cast(T.DecimalType(10, 0))).cast(_D17) * rate


def amount_due_expr(p: Column, d: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """``P + I`` rounded to a whole number, ties away from zero, as bigint."""
    return (p + F.round(interest_exact(p, d, policy), 0).cast("bigint")).cast("bigint")


def installments_expr(term_days: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Number of whole installments in the term (the remainder is dropped)."""
    return F.floor(term_days / F.lit(policy.installment_days)).cast("int")


def first_installment_expr(amount_due: Column, n: Column) -> Column:
    """``amount_due / n`` rounded half to even; null for n = 0 or null."""
    q = F.try_divide(amount_due.cast(T.DecimalType(20, 0)), n.cast(T.DecimalType(10, 0)))
    return F.bround(q, 0).cast("bigint")


def first_payment_date_expr(created: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    return F.date_add(F.to_date(created), policy.first_payment_after_days)


def principal_balance(book: LoanBook) -> DataFrame:
    """``billing_id, principal_rem_balance`` = price_unlock - price_upfront."""
    b = book.billings
    return b.select(F.col("id").alias("billing_id"),
                    principal(F.col("price_unlock"), F.col("price_upfront")).alias("principal_rem_balance"))


PRINCIPAL_BALANCE_SQL = "SELECT id AS billing_id, price_unlock - price_upfront AS principal_rem_balance FROM billings"


def down_payment_interest(book: LoanBook, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``billing_id, interest_on_downpayment``: interest over the down-payment period,
    one decimal, ties away from zero."""
    b = book.billings
    p = principal(F.col("price_unlock"), F.col("price_upfront"))
    i = interest_exact(p, duration_days("down_payment_period"), policy)
    return b.select(F.col("id").alias("billing_id"),
                    F.round(i, 1).cast(T.DecimalType(38, 1)).alias("interest_on_downpayment"))


def interest_sql(b: str) -> str:
    """DuckDB expression for the rounded interest of billing alias ``b``, from the
    whole-number form of the rule: 10 × round(I, 1) = (P·d + 364) div 730 for P >= 0."""
    p = f"({b}.price_unlock - {b}.price_upfront)"
    d = days_sql(f"{b}.down_payment_period")
    return (f"(CAST(CASE WHEN {p} >= 0 THEN ({p} * {d} + 364) // 730 "
            f"ELSE -(((-{p}) * {d} + 364) // 730) END AS DECIMAL(38,0)) / 10)")


DOWN_PAYMENT_INTEREST_SQL = f"SELECT b.id AS billing_id, {interest_sql('b')} AS interest_on_downpayment FROM billings b"


def amount_due(book: LoanBook, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``billing_id, amount_due``: principal plus down-payment interest, rounded."""
    b = book.billings
    p = principal(F.col("price_unlock"), F.col("price_upfront"))
    return b.select(F.col("id").alias("billing_id"),
                    amount_due_expr(p, duration_days("down_payment_period"), policy).alias("amount_due"))


def amount_due_sql(b: str) -> str:
    """DuckDB expression for the amount due of billing alias ``b`` (exact integers)."""
    p = f"({b}.price_unlock - {b}.price_upfront)"
    d = days_sql(f"{b}.down_payment_period")
    return (f"(CASE WHEN {p} >= 0 THEN {p} + ({p} * {d} + 3649) // 7300 "
            f"ELSE {p} - ((-{p}) * {d} + 3649) // 7300 END)")


def first_installment_sql(a: str, b: str) -> str:
    """DuckDB expression for the first installment of account ``a`` and billing ``b``."""
    return (f"CAST(round_even(CAST({amount_due_sql(b)} AS DECIMAL(38,10)) / "
            f"NULLIF({days_sql(a + '.nominal_term')} // 30, 0), 0) AS BIGINT)")


AMOUNT_DUE_SQL = f"SELECT b.id AS billing_id, CAST({amount_due_sql('b')} AS BIGINT) AS amount_due FROM billings b"


def installment_count(book: LoanBook, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``account_id, num_installments``: whole 30-day installments in the term."""
    return book.accounts.select(F.col("id").alias("account_id"),
                                installments_expr(duration_days("nominal_term"), policy).alias("num_installments"))


INSTALLMENT_COUNT_SQL = f"""
SELECT id AS account_id, CAST({days_sql('nominal_term')} // 30 AS INTEGER) AS num_installments FROM accounts
"""


def loan_terms(book: LoanBook, *account_cols: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Loans with every derived term: principal, interest, amount_due, installments,
    first_installment, down_payment_date, first_payment_date, term_days, dp_days."""
    lo = loan_terms_base(book, *account_cols)
    p = principal(F.col("price_unlock"), F.col("price_upfront"))
    return (
        lo.withColumn("principal", p)
        .withColumn("interest_raw", interest_exact(F.col("principal"), F.col("dp_days"), policy))
        .withColumn("interest", F.round("interest_raw", 1).cast(T.DecimalType(38, 1)))
        .withColumn("amount_due", amount_due_expr(F.col("principal"), F.col("dp_days"), policy))
        .withColumn("installments", installments_expr(F.col("term_days"), policy))
        .withColumn("first_installment", first_installment_expr(F.col("amount_due"), F.col("installments")))
        .withColumn("down_payment_date", F.to_date("billing_created"))
        .withColumn("first_payment_date", first_payment_date_expr(F.col("billing_created"), policy))
        .drop("interest_raw")
    )


def first_installment_amount(book: LoanBook, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``account_id, first_installment_amount``: amount due over the installments,
    ties to even; null when there is no whole installment."""
    return loan_terms(book, policy=policy).select(
        "account_id", F.col("first_installment").alias("first_installment_amount"))


FIRST_INSTALLMENT_AMOUNT_SQL = f"""
SELECT a.id AS account_id, {first_installment_sql('a', 'b')} AS first_installment_amount
FROM accounts a JOIN billings b ON a.billing_id = b.id
"""


def first_payment_date(book: LoanBook, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``billing_id, down_payment_date, first_payment_date`` (sale date + 30 days)."""
    b = book.billings
    return b.select(F.col("id").alias("billing_id"), F.to_date("created_when").alias("down_payment_date"),
                    first_payment_date_expr(F.col("created_when"), policy).alias("first_payment_date"))


FIRST_PAYMENT_DATE_SQL = """
SELECT id AS billing_id, CAST(created_when AS DATE) AS down_payment_date,
       CAST(CAST(created_when AS DATE) + INTERVAL 30 DAY AS DATE) AS first_payment_date FROM billings
"""


def loan_duration(book: LoanBook) -> DataFrame:
    """``account_id, loan_duration_days, loan_duration_month``: term in days and in
    months of the registration month's length (one decimal, ties away from zero)."""
    lo = loans(book, "nominal_term", "registration_date")
    days = duration_days("nominal_term")
    months = F.round(days.cast(T.DecimalType(10, 0)) / days_in_month("registration_date").cast(
        T.DecimalType(2, 0)), 1).cast(T.DecimalType(38, 1))
    return lo.select("account_id", days.alias("loan_duration_days"), months.alias("loan_duration_month"))


LOAN_DURATION_SQL = f"""
SELECT a.id AS account_id, {days_sql('a.nominal_term')} AS loan_duration_days,
  CAST(round(CAST({days_sql('a.nominal_term')} AS DECIMAL(20,6))
       / day(last_day(CAST(a.registration_date AS DATE))), 1) AS DECIMAL(38,1)) AS loan_duration_month
FROM billings b JOIN accounts a ON a.billing_id = b.id
"""


def installment_rows(book: LoanBook, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``account_id, installment, due_date, amount, total``: each loan expanded into its
    30-day installments. All but the last are the first installment; the last takes
    the remainder so the amounts sum to the amount due. ``total`` is the sum of the
    amounts up to this installment.

    The expansion is an ``explode`` of a per-row sequence, generated inside the task
    that holds the loan; it needs no shuffle."""
    lt = loan_terms(book, "registration_date", policy=policy).where(
        (F.col("installments") > 0) & F.col("registration_date").isNotNull()
        & F.col("first_installment").isNotNull())
    n, fi = F.col("installments"), F.col("first_installment")
    ex = lt.select("account_id", "registration_date", "dp_days", n.alias("n"), fi.alias("fi"), "amount_due",
                   F.explode(F.sequence(F.lit(1), n)).alias("installment"))
    start = F.date_add(F.to_date("registration_date"), F.col("dp_days"))
    last = F.col("installment") == F.col("n")
    return ex.select(
        "account_id", F.col("installment").cast("int").alias("installment"),
        F.date_add(start, (F.col("installment") - 1) * F.lit(policy.installment_days)).alias("due_date"),
        F.when(last, F.col("amount_due") - (F.col("n") - 1) * F.col("fi")).otherwise(F.col("fi")).alias("amount"),
        F.when(last, F.col("amount_due")).otherwise(F.col("installment") * F.col("fi")).alias("total"),
    )


def installment_schedule(book: LoanBook, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``account_id, installment, due_date, amount`` of every installment of every loan."""
    return installment_rows(book, policy).drop("total")


def schedule_sql(*more: str) -> str:
    """DuckDB statement for the installments, with ``more`` columns over the number ``i`` of
    ``n`` installments of ``fi`` each and the amount ``due``."""
    return f"""
WITH l AS (
  SELECT a.id AS account_id, a.registration_date, {days_sql('b.down_payment_period')} AS d,
         {days_sql('a.nominal_term')} // 30 AS n, {first_installment_sql('a', 'b')} AS fi,
         {amount_due_sql('b')} AS due
  FROM accounts a JOIN billings b ON a.billing_id = b.id),
f AS (SELECT * FROM l WHERE n > 0 AND registration_date IS NOT NULL AND fi IS NOT NULL),
x AS (SELECT *, unnest(generate_series(1, n)) AS i FROM f)
SELECT {", ".join(("account_id", "CAST(i AS INTEGER) AS installment",
                   "CAST(CAST(registration_date AS DATE) + CAST(d + 30 * (i - 1) AS INTEGER) AS DATE) AS due_date",
                   "CAST(CASE WHEN i < n THEN fi ELSE due - (n - 1) * fi END AS BIGINT) AS amount", *more))}
FROM x
"""


INSTALLMENT_SCHEDULE_SQL = schedule_sql()


def loan_terms_table_frame(book: LoanBook, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per loan with its derived terms (the columns of the stored terms table)."""
    lt = loan_terms(book, "registration_date", policy=policy)
    months = F.round(F.col("term_days").cast(T.DecimalType(10, 0)) / days_in_month("registration_date").cast(
        T.DecimalType(2, 0)), 1).cast(T.DecimalType(38, 1))
    return lt.select(
        "account_id", "billing_id", "principal", "interest", "amount_due", "installments",
        "first_installment", "down_payment_date", "first_payment_date", months.alias("duration_months"))
