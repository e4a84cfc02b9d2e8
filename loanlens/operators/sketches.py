"""Distribution summaries of payments: distinct payers per month, payment-size
quantiles per merchant, and accounts receiving an outsized share of payments.

Each summary is built from per-task partial aggregates that merge across tasks, so
memory per group stays bounded however many rows a group (a month, a merchant, the
pooled account) holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.book import LoanBook, account_copies, payment_receipts
from loanlens.functions.expressions import in_fiscal_years, month_start, valid_amount
from loanlens.policy import DEFAULT_POLICY, Policy
from loanlens.session import cut_lineage


def _clean_rows(book: LoanBook, policy: Policy) -> DataFrame:
    return payment_receipts(book, valid_amount("amount") & in_fiscal_years("effective_when", policy), policy)


def approx_active_accounts(book: LoanBook, rsd: float = 0.01, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``month, active_accounts, payments``: distinct paying accounts per month of
    clean payments, estimated with HyperLogLog++ at relative standard deviation
    ``rsd`` (0.01 keeps estimates far inside 5%), and the exact clean row count.

    Payments are counted per account and month before the join with the accounts copy
    count, so an account with very many payments is a few rows there. The join keeps only
    linked accounts and restores the row multiplicity of the clean-payments table."""
    months = _clean_rows(book, policy).groupBy("account_id", month_start("effective_when").alias("month")).agg(F.count("*").alias("n"))
    return months.join(account_copies(book), "account_id").groupBy("month").agg(
        F.approx_count_distinct("account_id", rsd).cast("double").alias("active_accounts"),
        F.sum(F.col("n") * F.col("copies")).alias("payments"))


# Radix select reads a 64-bit value as four 16-bit digits, most significant first.
DIGIT_BITS = 16
DIGIT_SHIFTS = (48, 32, 16, 0)
# Flipping the sign bit orders signed 64-bit values as unsigned bit strings.
SIGN_BIT = -(2 ** 63)


def weighted_quantiles(hist: DataFrame, key: str, value: str, weight: str,
                       fractions: dict[str, tuple[int, int]]) -> DataFrame:
    """Exact lower quantiles of a weighted histogram ``(key, value, weight)``: for
    each ``name: (num, den)``, the smallest value whose cumulative weight reaches
    ``num/den`` of the key's total. Returns ``key, n, *names``; null keys form their
    own group. Values are whole numbers (cast to bigint); weights are positive.

    The answer is found by radix select, one 16-bit digit of the value per pass.
    Each pass sums the weights per (key, prefix found so far, next digit), keeps the
    prefixes still sought, and picks the digit where the running weight reaches the
    rank still needed. A window therefore sees at most 65,536 digit rows of one key
    and quantile, however many distinct values a large key holds; the histogram is
    stored once and read once per digit."""
    h = cut_lineage(hist.select(
        F.col(key).alias("k"),
        F.col(value).cast("bigint").bitwiseXOR(F.lit(SIGN_BIT).cast("bigint")).alias("u"),
        F.col(weight).cast("bigint").alias("w")))
    totals = h.groupBy("k").agg(F.sum("w").alias("n"))
    wanted = F.array(*[
        F.struct(F.lit(name).alias("q"), F.expr(f"(n * {num} + {den - 1}) div {den}").alias("r"))
        for name, (num, den) in fractions.items()])
    targets = totals.select("k", F.explode(wanted).alias("t")).select(
        "k", "t.q", F.lit(0).cast("bigint").alias("p"), "t.r")
    mask = F.lit((1 << DIGIT_BITS) - 1).cast("bigint")
    for shift in DIGIT_SHIFTS:
        prefix = (F.shiftrightunsigned("u", shift + DIGIT_BITS) if shift + DIGIT_BITS < 64
                  else F.lit(0).cast("bigint"))
        digits = h.groupBy(F.col("k").alias("gk"), prefix.alias("gp"),
                           F.shiftrightunsigned("u", shift).bitwiseAND(mask).alias("d")).agg(
            F.sum("w").alias("dw"))
        j = targets.join(digits, F.col("k").eqNullSafe(F.col("gk")) & (F.col("p") == F.col("gp")))
        w = Window.partitionBy("k", "q").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
        cum = j.select("k", "q", "p", "r", "d", "dw", F.sum("dw").over(w).alias("cum"))
        before = F.col("cum") - F.col("dw")
        targets = cut_lineage(cum.where((F.col("cum") >= F.col("r")) & (before < F.col("r"))).select(
            "k", "q", F.shiftleft("p", DIGIT_BITS).bitwiseOR(F.col("d")).alias("p"),
            (F.col("r") - before).alias("r")))
    found = targets.select("k", "q", F.col("p").bitwiseXOR(F.lit(SIGN_BIT).cast("bigint")).alias("v"))
    picked = found.groupBy(F.col("k").alias("pk")).agg(
        *[F.max(F.when(F.col("q") == name, F.col("v"))).alias(name) for name in fractions])
    return totals.join(picked, F.col("k").eqNullSafe(F.col("pk")), "left").select(
        F.col("k").alias(key), "n", *fractions)


def payment_amount_quantiles(book: LoanBook, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``merchant_id, payments, median, p90`` of clean non-down payment amounts per
    merchant (the linked accounts row's organization_id; null is a merchant).

    The quantiles are exact: amounts are counted per (account, amount) before the
    join with accounts, then per (merchant, amount); the quantile is read from that
    histogram by an exact radix select, so no step holds all distinct amounts of a
    large merchant in one group."""
    pr = _clean_rows(book, policy).where(
        ~F.coalesce(F.col("is_down_payment"), F.lit(False)) & F.col("account_id").isNotNull())
    per_amount = pr.groupBy("account_id", "base_amount").agg(F.count(F.lit(1)).alias("n"))
    acc = book.accounts.where(F.col("id").isNotNull()).groupBy(
        F.col("id").alias("account_id"), F.col("organization_id").alias("merchant_id")).agg(
        F.count(F.lit(1)).alias("copies"))
    hist = per_amount.join(acc, "account_id").groupBy("merchant_id", "base_amount").agg(
        F.sum(F.col("n") * F.col("copies")).alias("w"))
    q = weighted_quantiles(hist, "merchant_id", "base_amount", "w", {"median": (1, 2), "p90": (9, 10)})
    return q.select("merchant_id", F.col("n").alias("payments"), F.col("median").cast("bigint"),
                    F.col("p90").cast("bigint"))


def heavy_payer_accounts(book: LoanBook, threshold: float = 0.01) -> DataFrame:
    """``account_id, share``: accounts holding more than ``threshold`` of all payment
    rows with a non-null account, with their exact share.

    Counts per account are combined map-side (the pooled account is one partial row
    per task); the total is a scalar aggregate of the same counts."""
    counts = book.payments.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") > total * F.lit(threshold)).select(
        "account_id", (F.col("n") / total).alias("share"))
