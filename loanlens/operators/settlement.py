"""What payments buy: installments covered in order, and days a device stays enabled.

Both analyses walk through one account's payments in date order. Payments are summed per
day first, so an account has at most one entry per day of the fiscal years, however many
payments it holds, and its days fit into an array that joins to the loans many-to-one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.book import LoanBook, clean_account_days, loan_terms_base, payment_receipts
from loanlens.functions.expressions import base_sql, in_fiscal_years, lit_date, valid_amount
from loanlens.operators.terms import installment_rows, schedule_sql
from loanlens.policy import DEFAULT_POLICY, Policy


def installment_settlement(book: LoanBook, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``account_id, installment, due_date, amount, settled_on, days_late`` per installment.

    Payments other than down payments cover the installments from the first one on.
    ``settled_on`` is the first day by whose end they add up to this installment and all
    before it (null if they never do); ``days_late`` counts from the due date and is 0 for
    an early settlement. Each loan of an account is matched against all its payments."""
    so_far = F.sum("paid_non_down").over(Window.partitionBy("account_id").orderBy("effective_date"))
    totals = (
        clean_account_days(book, policy).where("payments_non_down > 0")
        .select(F.col("account_id").alias("payer"), F.struct("effective_date", so_far.alias("paid")).alias("day"))
        .groupBy("payer").agg(F.sort_array(F.collect_list("day")).alias("days"))
    )
    covering = F.filter("days", lambda day: day["paid"] >= F.col("total"))
    matched = installment_rows(book, policy).join(totals, F.col("account_id") == F.col("payer"), "left").select(
        "account_id", "installment", "due_date", "amount", F.get(covering, F.lit(0))["effective_date"].alias("settled_on"))
    late = F.datediff("settled_on", "due_date")
    return matched.withColumn("days_late", F.when(late < 0, 0).otherwise(late))


INSTALLMENT_SETTLEMENT_SQL = f"""
WITH s AS ({schedule_sql("CASE WHEN i < n THEN i * fi ELSE due END AS total")}),
days AS (SELECT p.account_id, CAST(r.effective_when AS DATE) AS day,
                sum(sum({base_sql('r.amount', 'r.currency', 'r.effective_when')}))
                  OVER (PARTITION BY p.account_id ORDER BY CAST(r.effective_when AS DATE)) AS paid
         FROM payments p JOIN receipts r ON p.receipt_id = r.id
         WHERE r.amount >= 0 AND year(r.effective_when) IN (2022, 2023) AND NOT coalesce(p.is_down_payment, false)
         GROUP BY 1, 2),
settled AS (SELECT s.account_id, s.total, min(days.day) AS settled_on
            FROM s JOIN days ON s.account_id = days.account_id AND days.paid >= s.total GROUP BY 1, 2)
SELECT s.account_id, s.installment, s.due_date, s.amount, t.settled_on,
       CAST(CASE WHEN t.settled_on < s.due_date THEN 0 ELSE datediff('day', s.due_date, t.settled_on) END AS INTEGER)
         AS days_late
FROM s LEFT JOIN settled t ON s.account_id = t.account_id AND s.total = t.total
"""


def device_days(book: LoanBook, as_of: dt.date | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``account_id, days_on, days_off, enabled_now`` per loan registered by ``as_of``.

    A device is enabled for its down-payment period. Each later payment buys whole days at
    the loan's daily price; they start when it arrives or when the days bought before run
    out. Once all payments together exceed the price, the device stays on."""
    as_of = as_of or policy.as_of
    loans = loan_terms_base(book, "registration_date").withColumn("registered", F.to_date("registration_date")).where(
        (F.col("registered") <= lit_date(as_of)) & (F.col("price_unlock") > 0) & (F.col("term_days") > 0)
        & F.col("dp_days").isNotNull())
    terms = ["account_id", "term_days", "price_unlock"]
    # Each payment buys whole days, so payments can't be added up before they meet the loan's
    # terms; but equal amounts of a day can be counted, which leaves few rows of a large account.
    down = F.coalesce("is_down_payment", F.lit(False)).alias("down")
    payments = payment_receipts(book, valid_amount("amount") & in_fiscal_years("effective_when", policy), policy).where(
        F.to_date("effective_when") <= lit_date(as_of)).groupBy(
        "account_id", F.to_date("effective_when").alias("day"), "base_amount", down).agg(F.count("*").alias("times"))
    bought = F.expr("CAST(base_amount AS DECIMAL(20, 0)) * term_days div price_unlock") * F.col("times")
    days = (
        payments.join(loans.select(terms).distinct(), "account_id")
        .groupBy(*terms, "day")
        .agg(F.sum(F.col("base_amount") * F.col("times")).alias("paid"),
             F.sum(F.when(F.col("down"), 0).otherwise(bought)).alias("bought"))
        .groupBy(*terms).agg(F.sort_array(F.collect_list(F.struct("day", "paid", "bought"))).alias("days"))
    )
    no_days = F.array().cast("array<struct<day: date, paid: bigint, bought: bigint>>")
    age = F.datediff(lit_date(as_of), "registered")
    use = loans.join(days, terms, "left").select(
        "account_id", age.alias("age"), F.aggregate(F.coalesce("days", no_days), _fresh_device(), _next_day).alias("d"))
    # Bought days count up to the unlocking or as_of; whatever was bought beyond is unused.
    end = F.coalesce("d.unlocked", F.col("age") + 1)
    on = F.col("d.bought") - F.greatest(F.col("d.runs_out") - end, F.lit(0)) + F.col("age") + 1 - end
    return use.select("account_id", on.cast("int").alias("days_on"), (F.col("age") + 1 - on).cast("int").alias("days_off"),
                      (F.col("d.unlocked").isNotNull() | (F.col("d.runs_out") > F.col("age"))).alias("enabled_now"))


def _fresh_device() -> Column:
    """A device at registration. Days are counted from there: ``runs_out`` is the first day
    not yet bought, ``unlocked`` the day from which the device stays on."""
    down = F.col("dp_days").cast("bigint")
    return F.struct(F.lit(0).cast("bigint").alias("paid"), down.alias("bought"), down.alias("runs_out"),
                    F.lit(None).cast("int").alias("unlocked"))


def _next_day(device: Column, day: Column) -> Column:
    """The device after one more day with payments."""
    at = F.greatest(F.datediff(day["day"], "registered"), F.lit(0))
    paid = device["paid"] + day["paid"]
    unlocked = F.coalesce(device["unlocked"], F.when(paid > F.col("price_unlock"), at))
    return F.struct(
        paid.alias("paid"),
        (device["bought"] + F.when(unlocked.isNull(), day["bought"]).otherwise(0)).alias("bought"),
        F.when(unlocked.isNull(), F.greatest(device["runs_out"], at.cast("bigint")) + day["bought"])
        .otherwise(device["runs_out"]).alias("runs_out"),
        unlocked.alias("unlocked"))
