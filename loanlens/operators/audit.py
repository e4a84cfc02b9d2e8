"""Receipt audits and data-quality checks.

The source schema declares every column required, every id unique and every link
resolvable; the exports break all three. These jobs report the breaks as data instead
of failing the load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens import schemas
from loanlens.book import LoanBook
from loanlens.functions.expressions import days_sql, duration_days, in_year

MISDATED_YEAR = 1900


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# --- receipt profile ------------------------------------------------------------------

def negative_receipts(book: LoanBook) -> DataFrame:
    """Receipts with an amount below zero, such as the -99999999 sentinel."""
    return book.receipts.where(F.col("amount") < 0).select("id", "amount")


NEGATIVE_RECEIPTS_SQL = "SELECT id, amount FROM receipts WHERE amount < 0"


def receipt_currencies(book: LoanBook) -> DataFrame:
    """Distinct currency codes exactly as stored (case and spaces matter)."""
    return book.receipts.select("currency").distinct()


RECEIPT_CURRENCIES_SQL = "SELECT DISTINCT currency FROM receipts"


def registration_years(book: LoanBook) -> DataFrame:
    """Distinct calendar years of account registration (null is one row)."""
    return book.accounts.select(F.year("registration_date").alias("registration_year")).distinct()


REGISTRATION_YEARS_SQL = (
    "SELECT DISTINCT CAST(year(registration_date) AS INTEGER) AS registration_year FROM accounts")


def fiscal_years(book: LoanBook) -> DataFrame:
    """Distinct calendar years of receipt dates; exposes 1900 and out-of-range years."""
    return book.receipts.select(F.year("effective_when").alias("year")).distinct()


FISCAL_YEARS_SQL = "SELECT DISTINCT CAST(year(effective_when) AS INTEGER) AS year FROM receipts"


def misdated_receipts(book: LoanBook) -> DataFrame:
    """Every receipt dated in 1900, all columns, repeats kept."""
    return book.receipts.where(in_year("effective_when", MISDATED_YEAR))


MISDATED_RECEIPTS_SQL = "SELECT * FROM receipts WHERE year(effective_when) = 1900"


def misdated_currencies(book: LoanBook) -> DataFrame:
    """Distinct currencies among receipts dated in 1900."""
    return misdated_receipts(book).select("currency").distinct()


MISDATED_CURRENCIES_SQL = "SELECT DISTINCT currency FROM receipts WHERE year(effective_when) = 1900"


def misdated_total(book: LoanBook) -> DataFrame:
    """One row: raw sum of 1900-dated amounts (no conversion, negatives kept)."""
    return misdated_receipts(book).agg(F.sum("amount").alias("sum"))


MISDATED_TOTAL_SQL = (
    "SELECT CAST(sum(amount) AS BIGINT) AS sum FROM receipts WHERE year(effective_when) = 1900")


def misdated_count(book: LoanBook) -> DataFrame:
    """One row: number of 1900-dated receipts with an id."""
    return misdated_receipts(book).agg(F.count("id").alias("count"))


MISDATED_COUNT_SQL = (
    "SELECT CAST(count(id) AS BIGINT) AS count FROM receipts WHERE year(effective_when) = 1900")


# --- key checks -----------------------------------------------------------------------

def duplicate_keys(book: LoanBook) -> DataFrame:
    """``table_name, id, copies`` for every non-null id held by two or more rows.

    Only the id column is read and shuffled; the count is combined map-side."""
    frames = [
        book.table(t).where(F.col("id").isNotNull()).groupBy("id")
        .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
        .select(F.lit(t).alias("table_name"), "id", "copies")
        for t in schemas.TABLES
    ]
    return _union(frames)


DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, id, CAST(count(*) AS BIGINT) AS copies FROM {t} "
    f"WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"
    for t in schemas.TABLES
)


def _missing_expr(field: T.StructField):
    c = F.col(field.name)
    miss = c.isNull()
    if isinstance(field.dataType, T.StringType):
        miss = miss | (F.trim(c) == F.lit(""))
    return F.count_if(miss).alias(field.name)


def missing_values(book: LoanBook) -> DataFrame:
    """``table_name, column_name, missing`` for every column of the seven tables.

    One scan and one global aggregate per table; text that is blank after trimming
    spaces counts as missing."""
    frames = []
    for t in schemas.TABLES:
        fields = schemas.SCHEMAS[t].fields
        counts = book.table(t).agg(*[_missing_expr(f) for f in fields])
        frames.append(
            counts.unpivot([], [f.name for f in fields], "column_name", "missing")
            .select(F.lit(t).alias("table_name"), "column_name", "missing"))
    return _union(frames)


def _missing_sql() -> str:
    parts = []
    for t, s in schemas.SCHEMAS.items():
        for f in s.fields:
            cond = f"{f.name} IS NULL"
            if isinstance(f.dataType, T.StringType):
                cond += f" OR trim({f.name}, ' ') = ''"
            parts.append(f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
                         f"CAST(count_if({cond}) AS BIGINT) AS missing FROM {t}")
    return " UNION ALL ".join(parts)


MISSING_VALUES_SQL = _missing_sql()

# The six links of the book: (child table, foreign key, parent table), named
# "child.key → parent.id".
LINKS: tuple[tuple[str, str, str], ...] = (
    ("accounts", "billing_id", "billings"),
    ("accounts", "organization_id", "organizations"),
    ("accounts", "group_id", "pricing_groups"),
    ("payments", "receipt_id", "receipts"),
    ("payments", "account_id", "accounts"),
    ("pricing_groups", "product_id", "products"),
)


def link_name(child: str, key: str, parent: str) -> str:
    return f"{child}.{key} → {parent}.id"


def orphan_keys(book: LoanBook) -> DataFrame:
    """``link, id, missing_key``: child rows whose non-null key matches no parent id.

    A left anti join per link; the parent side is only its id column, so the planner
    broadcasts it when small and sort-merges it otherwise."""
    frames = []
    for child, key, parent in LINKS:
        c = book.table(child).where(F.col(key).isNotNull()).select(
            F.col("id"), F.col(key).alias("missing_key"))
        p = book.table(parent).select(F.col("id").alias("parent_id")).where(F.col("parent_id").isNotNull())
        frames.append(
            c.join(p, c["missing_key"] == p["parent_id"], "left_anti")
            .select(F.lit(link_name(child, key, parent)).alias("link"), "id", "missing_key")
            .distinct())
    return _union(frames)


ORPHAN_KEYS_SQL = " UNION ".join(
    f"SELECT '{link_name(c, k, p)}' AS link, id, {k} AS missing_key FROM {c} "
    f"WHERE {k} IS NOT NULL AND {k} NOT IN (SELECT id FROM {p} WHERE id IS NOT NULL)"
    for c, k, p in LINKS
)


def invalid_values(book: LoanBook) -> DataFrame:
    """``table_name, id, reason`` for rows that break the book's value rules.

    Reasons: unreadable_duration (accounts.nominal_term, billings.down_payment_period
    null or without a day count), negative_amount, missing_amount, misdated (1900) and
    missing_date (receipts)."""
    acc = book.accounts.where(duration_days("nominal_term").isNull()).select(
        F.lit("accounts").alias("table_name"), "id", F.lit("unreadable_duration").alias("reason"))
    bil = book.billings.where(duration_days("down_payment_period").isNull()).select(
        F.lit("billings").alias("table_name"), "id", F.lit("unreadable_duration").alias("reason"))
    r = book.receipts
    reasons = F.array(
        F.when(F.col("amount") < 0, F.lit("negative_amount")),
        F.when(F.col("amount").isNull(), F.lit("missing_amount")),
        F.when(in_year("effective_when", MISDATED_YEAR), F.lit("misdated")),
        F.when(F.col("effective_when").isNull(), F.lit("missing_date")),
    )
    rec = (
        r.where((F.col("amount") < 0) | F.col("amount").isNull()
                | in_year("effective_when", MISDATED_YEAR) | F.col("effective_when").isNull())
        .select(F.lit("receipts").alias("table_name"), "id",
                F.explode(F.filter(reasons, lambda x: x.isNotNull())).alias("reason"))
    )
    return _union([acc, bil, rec]).where(F.col("id").isNotNull()).distinct()


INVALID_VALUES_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT 'accounts' AS table_name, id, 'unreadable_duration' AS reason FROM accounts
   WHERE {days_sql('nominal_term')} IS NULL
  UNION ALL
  SELECT 'billings', id, 'unreadable_duration' FROM billings
   WHERE {days_sql('down_payment_period')} IS NULL
  UNION ALL SELECT 'receipts', id, 'negative_amount' FROM receipts WHERE amount < 0
  UNION ALL SELECT 'receipts', id, 'missing_amount' FROM receipts WHERE amount IS NULL
  UNION ALL SELECT 'receipts', id, 'misdated' FROM receipts WHERE year(effective_when) = 1900
  UNION ALL SELECT 'receipts', id, 'missing_date' FROM receipts WHERE effective_when IS NULL
) WHERE id IS NOT NULL
"""


def conflicting_duplicates(book: LoanBook) -> DataFrame:
    """``table_name, id, versions`` for ids stored with two or more differing rows.

    First the ids held by more than one row are found from the id column alone; only
    rows of those ids are then deduplicated in full, so the wide shuffle touches the
    repeated ids instead of the whole table."""
    frames = []
    for t in schemas.FACT_TABLES:
        df = book.table(t).where(F.col("id").isNotNull())
        repeated = df.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("id")
        versions = (
            df.join(repeated, "id", "left_semi").distinct()
            .groupBy("id").agg(F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") > 1)
        )
        frames.append(versions.select(F.lit(t).alias("table_name"), "id", "versions"))
    return _union(frames)


CONFLICTING_DUPLICATES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, id, CAST(count(*) AS BIGINT) AS versions FROM "
    f"(SELECT DISTINCT * FROM {t} WHERE id IS NOT NULL) GROUP BY id HAVING count(*) > 1"
    for t in schemas.FACT_TABLES
)


def shared_receipts(book: LoanBook) -> DataFrame:
    """``receipt_id, payments``: receipts referenced by two or more distinct payment ids.

    Distinct (receipt, payment) pairs are formed first (shuffled on both keys), then
    counted per receipt with a map-side combine, so one heavily shared receipt cannot
    pile up in one task."""
    pairs = (
        book.payments.where(F.col("receipt_id").isNotNull() & F.col("id").isNotNull())
        .select("receipt_id", "id").distinct()
    )
    return (
        pairs.groupBy("receipt_id").agg(F.count(F.lit(1)).alias("payments"))
        .where(F.col("payments") >= 2)
    )


SHARED_RECEIPTS_SQL = """
SELECT receipt_id, CAST(count(DISTINCT id) AS BIGINT) AS payments FROM payments
WHERE receipt_id IS NOT NULL AND id IS NOT NULL
GROUP BY receipt_id HAVING count(DISTINCT id) >= 2
"""


def unlinked_receipts(book: LoanBook) -> DataFrame:
    """Receipts that no payment refers to: ``id, amount, effective_when``, one row per
    distinct version."""
    linked = book.payments.select(F.col("receipt_id")).where(F.col("receipt_id").isNotNull())
    r = book.receipts.where(F.col("id").isNotNull()).select("id", "amount", "effective_when")
    return r.join(linked, r["id"] == linked["receipt_id"], "left_anti").distinct()


UNLINKED_RECEIPTS_SQL = """
SELECT DISTINCT id, amount, effective_when FROM receipts
WHERE id IS NOT NULL AND id NOT IN (SELECT receipt_id FROM payments WHERE receipt_id IS NOT NULL)
"""


def down_payment_reconciliation(book: LoanBook) -> DataFrame:
    """``flag, amount_match, payments``: the payments' down-payment flag against the
    amount rule the reference KPIs use (receipt amount equal to the upfront price).

    Payment-receipt rows are counted per (account, flag, amount) before meeting the
    loans, so the join with loans sees one row per distinct amount of an account."""
    p = book.payments.select("receipt_id", "account_id", "is_down_payment")
    r = book.receipts.select(F.col("id").alias("r_id"), "amount")
    per_amount = (
        p.join(r, p["receipt_id"] == r["r_id"])
        .groupBy("account_id", "is_down_payment", "amount").agg(F.count(F.lit(1)).alias("n"))
    )
    a = book.accounts.select(F.col("id").alias("a_id"), "billing_id")
    b = book.billings.select(F.col("id").alias("b_id"), "price_upfront")
    loans_upfront = a.join(b, a["billing_id"] == b["b_id"]).select("a_id", "price_upfront")
    j = per_amount.join(loans_upfront, per_amount["account_id"] == loans_upfront["a_id"])
    flag = (F.when(F.col("is_down_payment"), F.lit("true"))
            .when(~F.col("is_down_payment"), F.lit("false")).otherwise(F.lit("null")))
    match = (F.when(F.col("amount") == F.col("price_upfront"), F.lit("equal"))
             .when(F.col("amount").isNotNull() & F.col("price_upfront").isNotNull(), F.lit("different"))
             .otherwise(F.lit("unknown")))
    return j.groupBy(flag.alias("flag"), match.alias("amount_match")).agg(F.sum("n").alias("payments"))


DOWN_PAYMENT_RECONCILIATION_SQL = """
SELECT CASE WHEN p.is_down_payment THEN 'true' WHEN NOT p.is_down_payment THEN 'false' ELSE 'null' END AS flag,
       CASE WHEN r.amount = b.price_upfront THEN 'equal'
            WHEN r.amount IS NOT NULL AND b.price_upfront IS NOT NULL THEN 'different'
            ELSE 'unknown' END AS amount_match,
       CAST(count(*) AS BIGINT) AS payments
FROM payments p JOIN receipts r ON p.receipt_id = r.id
JOIN accounts a ON p.account_id = a.id JOIN billings b ON a.billing_id = b.id
GROUP BY 1, 2
"""
