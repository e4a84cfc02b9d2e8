"""The loan book: seven DataFrames and the joins every report builds on.

Shorthand used throughout the package:

* **loans** - accounts joined to billings on ``billing_id``; every matching pair is a row.
* **paid** - payments joined to accounts (``account_id``) and receipts (``receipt_id``).
* **clean payments** - paid rows with a valid amount, dated in a fiscal year, converted
  to base currency.

No join here drops or deduplicates rows: a repeated id multiplies rows exactly as a
relational join does, and the audit jobs report such repeats separately.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens import schemas
from loanlens.functions.expressions import (
    base_amount,
    duration_days,
    in_fiscal_years,
    valid_amount,
)
from loanlens.policy import DEFAULT_POLICY, Policy
from loanlens.session import cut_lineage


@dataclass(frozen=True)
class LoanBook:
    accounts: DataFrame
    billings: DataFrame
    payments: DataFrame
    receipts: DataFrame
    organizations: DataFrame
    pricing_groups: DataFrame
    products: DataFrame
    # Clean payments summed per account and day, stored once for reports that read
    # them several times (see ``with_clean_days``), and the policy they were built with.
    clean_days: DataFrame | None = field(default=None, compare=False, repr=False)
    clean_days_policy: Policy | None = field(default=None, compare=False, repr=False)
    # accounts joined to billings, stored once for reports that build loans several
    # times (see ``with_loan_rows``); billing columns carry a ``bill_`` prefix.
    loan_rows: DataFrame | None = field(default=None, compare=False, repr=False)

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "LoanBook":
        """Read ``<folder>/<table>.parquet`` for each table with its declared schema."""
        return cls(**{t: read_table(spark, folder, t) for t in schemas.TABLES})

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "LoanBook":
        return cls(**{t: tables[t] for t in schemas.TABLES})

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {t: self.table(t) for t in schemas.TABLES}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table with its declared schema (column pruning and filter pushdown reach
    the Parquet scan)."""
    return spark.read.schema((schemas.SCHEMAS | schemas.LOGS)[name]).parquet(os.path.join(folder, f"{name}.parquet"))


def _join_loan_rows(book: LoanBook) -> DataFrame:
    a = book.accounts.select(F.col("id").alias("account_id"),
                             *[c for c in schemas.ACCOUNTS.names if c != "id"])
    b = book.billings.select(*[F.col(c).alias("bill_" + c) for c in schemas.BILLINGS.names])
    return a.join(b, a["billing_id"] == b["bill_id"], "inner").drop("bill_id")


def loans(book: LoanBook, *account_cols: str, billing_cols: tuple[str, ...] = ()) -> DataFrame:
    """accounts joined to billings on ``billing_id``; every matching pair is a row.

    Returns ``account_id``, ``billing_id`` plus the requested account and billing
    columns (billing columns keep their names; ``created_when`` of billings is
    exposed as ``billing_created``). A book prepared by ``with_loan_rows`` reads the
    stored join instead of joining again."""
    def billing_name(c: str) -> str:
        return "billing_created" if c == "created_when" else c

    if book.loan_rows is not None:
        return book.loan_rows.select(
            "account_id", "billing_id", *account_cols,
            *[F.col("bill_" + c).alias(billing_name(c)) for c in billing_cols])
    a = book.accounts.select(F.col("id").alias("account_id"), "billing_id", *account_cols)
    b = book.billings.select(F.col("id").alias("b_id"), *[F.col(c).alias(billing_name(c)) for c in billing_cols])
    return a.join(b, a["billing_id"] == b["b_id"], "inner").drop("b_id")


def with_loan_rows(book: LoanBook) -> LoanBook:
    """The same book with accounts joined to billings stored once in the shared
    checkpoint folder, so a report that derives loans several times (disbursed
    terms, amounts due, first due dates) shuffles the two tables once."""
    if book.loan_rows is not None:
        return book
    return replace(book, loan_rows=cut_lineage(_join_loan_rows(book)))


def for_reports(book: LoanBook, policy: Policy = DEFAULT_POLICY) -> LoanBook:
    """The book with both shared inputs of multi-part reports stored once: the loans and
    the clean per-day collections. A book that has them is returned as it is."""
    return with_clean_days(with_loan_rows(book), policy)


def loan_terms_base(book: LoanBook, *account_cols: str) -> DataFrame:
    """Loans with the inputs of the loan-term arithmetic: price_unlock, price_upfront,
    term days T and down-payment days d."""
    return (
        loans(book, "nominal_term", *account_cols,
              billing_cols=("price_unlock", "price_upfront", "down_payment_period", "created_when"))
        .withColumn("term_days", duration_days("nominal_term"))
        .withColumn("dp_days", duration_days("down_payment_period"))
        .drop("nominal_term", "down_payment_period")
    )


def account_copies(book: LoanBook) -> DataFrame:
    """``account_id, copies``: how many accounts rows hold each id. Joining by this
    count reproduces the multiplicity of a join with the raw accounts table while the
    join itself stays many-to-one."""
    return (
        book.accounts.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("account_id"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def payment_receipts(book: LoanBook, receipt_filter=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """payments joined to receipts on ``receipt_id`` (every match a row), with the
    receipt's base amount. ``receipt_filter`` is applied to receipts before the join
    so it is pushed into the receipts scan."""
    r = book.receipts
    if receipt_filter is not None:
        r = r.where(receipt_filter)
    r = r.select(
        F.col("id").alias("r_id"), "amount", "currency", "effective_when",
        base_amount("amount", "currency", "effective_when", policy).alias("base_amount"),
    )
    p = book.payments.select(
        F.col("id").alias("payment_id"), "receipt_id", "account_id", "is_down_payment")
    return p.join(r, p["receipt_id"] == r["r_id"], "inner").drop("r_id")


def clean_payments(book: LoanBook, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Clean payments, one row per (payment, account row, receipt row) match.

    Valid amount (>= 0) and a fiscal-year date; base amount after currency
    conversion. Columns: payment_id, account_id, receipt_id, effective_date,
    base_amount, is_down_payment."""
    pr = payment_receipts(
        book, valid_amount("amount") & in_fiscal_years("effective_when", policy), policy)
    acc = book.accounts.select(F.col("id").alias("a_id")).where(F.col("a_id").isNotNull())
    return pr.join(acc, pr["account_id"] == acc["a_id"], "inner").select(
        "payment_id", "account_id", "receipt_id",
        F.to_date("effective_when").alias("effective_date"),
        "base_amount", "is_down_payment",
    )


AMOUNT_COLUMNS = ("paid", "payments", "paid_non_down", "payments_non_down", "first")


def _clean_payment_amounts(book: LoanBook, policy: Policy) -> DataFrame:
    pr = payment_receipts(
        book, valid_amount("amount") & in_fiscal_years("effective_when", policy), policy)
    non_down = ~F.coalesce(F.col("is_down_payment"), F.lit(False))
    first = F.struct(F.to_date("effective_when").alias("d"), F.col("payment_id").alias("pid"),
                     F.col("base_amount").alias("amt"))
    return pr.where(F.col("account_id").isNotNull()).select(
        "account_id", F.to_date("effective_when").alias("effective_date"),
        F.col("base_amount").alias("paid"), F.lit(1).cast("bigint").alias("payments"),
        F.when(non_down, F.col("base_amount")).alias("paid_non_down"),
        non_down.cast("bigint").alias("payments_non_down"),
        F.when(non_down, first).alias("first"))


def _per_day(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy("account_id", "effective_date").agg(
        F.sum("paid").alias("paid"), F.sum("payments").alias("payments"),
        F.sum("paid_non_down").alias("paid_non_down"), F.sum("payments_non_down").alias("payments_non_down"),
        F.min("first").alias("first"))


def clean_amounts(book: LoanBook, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Clean payments keyed by ``account_id, effective_date``, *before* any join with
    accounts (amounts are not yet multiplied by repeated accounts rows).

    Columns: ``paid, payments`` over all clean payments; ``paid_non_down,
    payments_non_down`` over those not flagged as down payments; ``first``, the
    earliest non-down payment as a struct ``(d, pid, amt)`` ordered by date, payment
    id and amount (null when there is none).

    Every column is a sum or a minimum, so a consumer that groups these rows by its
    own key (account and month, account, ...) gets the same answer whether the rows
    are single payments or per-day sums. A plain book gives one row per clean
    payment, and each consumer aggregates once at its own grain; a book prepared by
    ``with_clean_days`` gives the stored per-day sums instead."""
    if book.clean_days is not None and book.clean_days_policy == policy:
        return book.clean_days
    return _clean_payment_amounts(book, policy)


def clean_account_days(book: LoanBook, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``clean_amounts`` summed to one row per account and day with a clean payment.
    The sum is combined map-side, so a pooled account holding a large share of all
    payments collapses to one row per day inside each task."""
    if book.clean_days is not None and book.clean_days_policy == policy:
        return book.clean_days
    return _per_day(_clean_payment_amounts(book, policy))


def with_clean_days(book: LoanBook, policy: Policy = DEFAULT_POLICY) -> LoanBook:
    """The same book with its clean account-day sums stored once in the shared
    checkpoint folder. Reports that need collections several times (per month, to
    date, first payments, running totals) then read the stored sums instead of
    scanning and joining payments and receipts, the largest tables, once per use."""
    if book.clean_days is not None and book.clean_days_policy == policy:
        return book
    return replace(book, clean_days=cut_lineage(_per_day(_clean_payment_amounts(book, policy))),
                   clean_days_policy=policy)


def clean_payment_days(book: LoanBook, policy: Policy = DEFAULT_POLICY,
                       non_down_only: bool = False) -> DataFrame:
    """Clean payments summed per (account_id, effective_date): ``paid, payments``.

    Built on ``clean_account_days``: receipts are converted and summed per account
    and day *before* the join with accounts; the accounts copy count then restores
    the multiplicity of the row-level join."""
    days = clean_account_days(book, policy)
    if non_down_only:
        days = days.where(F.col("payments_non_down") > 0).select(
            "account_id", "effective_date", F.col("paid_non_down").alias("paid"),
            F.col("payments_non_down").alias("payments"))
    return days.join(account_copies(book), "account_id").select(
        "account_id", "effective_date",
        (F.col("paid") * F.col("copies")).alias("paid"),
        (F.col("payments") * F.col("copies")).alias("payments"),
    )
