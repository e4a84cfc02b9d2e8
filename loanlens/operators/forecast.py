"""Forecast of next months' collections per merchant.

Expected collections = installments scheduled to fall due in the month (from the
installment schedule of loans still owing money at the forecast date) × the merchant's
recent collection efficiency (clean installment money collected over the last
``lookback`` months, down payments left out / installments that fell due in those
months). A merchant without scheduled
dues in the lookback window takes the portfolio's efficiency.

Every input is reduced to (merchant, month) aggregates before the final joins; the
schedule is generated row by row inside the tasks holding each loan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.book import LoanBook, clean_payment_days
from loanlens.functions.expressions import lit_date
from loanlens.operators.terms import loan_terms
from loanlens.policy import DEFAULT_POLICY, Policy


def _schedule(book: LoanBook, policy: Policy) -> DataFrame:
    """Installment rows ``account_id, merchant_id, price_unlock, due_date, amount``."""
    lt = loan_terms(book, "registration_date", "organization_id", policy=policy).where(
        (F.col("installments") > 0) & F.col("registration_date").isNotNull() & F.col("first_installment").isNotNull())
    n, fi = F.col("installments"), F.col("first_installment")
    ex = lt.select("account_id", F.col("organization_id").alias("merchant_id"), "price_unlock",
                   "registration_date", "dp_days", n.alias("n"), fi.alias("fi"), "amount_due",
                   F.explode(F.sequence(F.lit(1), n)).alias("k"))
    start = F.date_add(F.to_date("registration_date"), F.col("dp_days"))
    return ex.select(
        "account_id", "merchant_id", "price_unlock",
        F.date_add(start, (F.col("k") - 1) * F.lit(policy.installment_days)).alias("due_date"),
        F.when(F.col("k") < F.col("n"), F.col("fi")).otherwise(
            F.col("amount_due") - (F.col("n") - 1) * F.col("fi")).alias("amount"))


def collections_forecast(book: LoanBook, as_of: dt.date | None = None, horizon: int = 3, lookback: int = 3,
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``merchant_id, month, scheduled_due, efficiency, forecast_collection`` for the
    ``horizon`` months after the month of ``as_of``."""
    as_of = as_of or policy.as_of
    asof = lit_date(as_of)
    asof_month = F.trunc(asof, "month")
    window_start = F.add_months(asof_month, -(lookback - 1))
    sched = _schedule(book, policy).where(F.col("due_date").isNotNull())

    days = clean_payment_days(book, policy)
    paid_to_date = days.where(F.col("effective_date") <= asof).groupBy(
        F.col("account_id").alias("p_account_id")).agg(F.sum("paid").alias("paid"))
    acc = book.accounts.where(F.col("id").isNotNull()).select(
        F.col("id").alias("account_id"), F.col("organization_id").alias("merchant_id"))

    # Efficiency over the lookback window: collections against dues, per merchant.
    recent_due = sched.where((F.col("due_date") >= window_start) & (F.col("due_date") <= asof)).groupBy(
        "merchant_id").agg(F.sum("amount").alias("due"))
    installments_paid = clean_payment_days(book, policy, non_down_only=True)
    recent_paid = installments_paid.where((F.col("effective_date") >= window_start) & (F.col("effective_date") <= asof)).groupBy(
        "account_id").agg(F.sum("paid").alias("paid")).join(acc, "account_id").groupBy("merchant_id").agg(
        F.sum("paid").alias("paid"))
    eff = recent_due.join(recent_paid, "merchant_id", "full").select(
        "merchant_id", F.try_divide(F.coalesce("paid", F.lit(0)).cast("double"),
                                    F.nullif("due", F.lit(0)).cast("double")).alias("efficiency"))
    overall = recent_paid.agg(F.sum("paid")).scalar().cast("double") / F.nullif(
        recent_due.agg(F.sum("due")).scalar(), F.lit(0)).cast("double")

    # Future dues of loans that still owe money at the forecast date.
    owing = sched.join(paid_to_date, sched["account_id"] == paid_to_date["p_account_id"], "left").where(
        F.coalesce("paid", F.lit(0)) < F.col("price_unlock"))
    first_month = F.add_months(asof_month, 1)
    last_month = F.add_months(asof_month, horizon)
    future = owing.withColumn("month", F.trunc("due_date", "month")).where(
        (F.col("month") >= first_month) & (F.col("month") <= last_month)).groupBy("merchant_id", "month").agg(
        F.sum("amount").alias("scheduled_due"))
    j = future.join(eff, "merchant_id", "left")
    e = F.coalesce("efficiency", overall)
    return j.select("merchant_id", "month", "scheduled_due", e.alias("efficiency"),
                    (F.col("scheduled_due") * e).alias("forecast_collection"))
