"""Multi-step reports built from the operators: the monthly dashboard and its trend,
merchant and product health, the loan fact and terms tables, the cash-flow report,
cross-report reconciliation and the data-quality audit.

Reports that store tables take an ``out`` folder (on shared storage) and overwrite
what a previous run for the same parameters left there, so reruns never double rows.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens import schemas
from loanlens.book import LoanBook, clean_account_days, for_reports, loans
from loanlens.functions.expressions import days_sql, duration_days, in_year, lit_date, month_start
from loanlens.operators import audit
from loanlens.operators.cashflow import (
    MONTHLY_COLLECTIONS_SQL,
    MONTHLY_DISBURSEMENTS_SQL,
    collections_by_month,
    dated_collections,
    dated_disbursements,
    disbursements_by_month,
    monthly_collections,
    monthly_disbursements,
    side_by_side,
)
from loanlens.operators.kpis import (
    ACCOUNT_MONEY_SQL,
    CLEAN_PAYMENTS_SQL,
    FIRST_PAYMENT_ON_TIME_SQL,
    OVERALL_COLLECTION_RATE_SQL,
    clean_payments,
    first_candidates,
    first_payment_on_time,
    fpot_expr,
    overall_collection_rate,
)
from loanlens.operators.lifecycle import _with_paid_and_unlock, loan_balances
from loanlens.operators.portfolio import (
    GROUP_PERFORMANCE_SQL,
    MERCHANT_LOANS_SQL,
    PRODUCT_PERFORMANCE_SQL,
    merchant_loans_unordered,
    product_performance,
)
from loanlens.operators.terms import (
    amount_due_sql,
    first_installment_sql,
    interest_sql,
    loan_terms,
    loan_terms_table_frame,
)
from loanlens.policy import DEFAULT_POLICY, Policy
from loanlens.session import cut_lineage


def _store(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the stored table read back."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


# --- dashboard ---------------------------------------------------------------------------

def monthly_dashboard_frame(book: LoanBook, as_of: dt.date | None = None,
                            policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``month, disbursed, collected, ocr, fpot_rate`` per month from the first month
    with a sale or a clean receipt through the month of ``as_of``. Every input is a
    month aggregate, so the final joins are over a few dozen rows. Collections, OCR
    and FPOT all read the loans and clean per-day collections stored once."""
    as_of = as_of or policy.as_of
    book = for_reports(book, policy)
    asof_month = F.trunc(lit_date(as_of), "month")
    dis = disbursements_by_month(book).where(F.col("month").isNotNull())
    col = collections_by_month(book, policy)
    first = dis.select("month").unionByName(col.select("month")).agg(F.min("month").alias("first"))
    months = first.where(F.col("first") <= asof_month).select(
        F.explode(F.sequence("first", asof_month, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    ocr = overall_collection_rate(book, as_of, policy).select("month", "ocr")
    fp = first_payment_on_time(book, as_of, policy).where(F.col("fpot").isNotNull()).groupBy(
        month_start("due_date").alias("month")).agg(F.avg(F.col("fpot").cast("double")).alias("fpot_rate"))
    return (months.join(dis, "month", "left").join(col, "month", "left").join(ocr, "month", "left")
            .join(fp, "month", "left")
            .select("month", "disbursed", "collected", "ocr", "fpot_rate"))


def monthly_dashboard(book: LoanBook, out: str, as_of: dt.date | None = None,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Refresh the stored dashboard for ``as_of`` (the folder for that date is
    replaced) and return it."""
    as_of = as_of or policy.as_of
    return _store(monthly_dashboard_frame(book, as_of, policy), os.path.join(out, f"as_of={as_of.isoformat()}"))


def monthly_trend(book: LoanBook, as_of: dt.date | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``month, disbursed_change, collected_change, ocr_change``: relative change
    against the previous calendar month's dashboard row."""
    d = monthly_dashboard_frame(book, as_of, policy)
    # The dashboard has one row per month, so this window is small.
    w = Window.orderBy("month")

    def change(c: str) -> F.Column:
        prev = F.lag(c).over(w)
        prev_month = F.lag("month").over(w)
        ok = (prev_month == F.add_months("month", -1)) & prev.isNotNull() & F.col(c).isNotNull() & (prev != 0)
        return F.when(ok, (F.col(c).cast("double") - prev.cast("double")) / prev.cast("double"))

    return d.select("month", change("disbursed").alias("disbursed_change"),
                    change("collected").alias("collected_change"), change("ocr").alias("ocr_change"))


def dashboard_change(book: LoanBook, start: dt.date = dt.date(2022, 7, 1), end: dt.date = dt.date(2022, 11, 1),
                     as_of: dt.date | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row: relative change of disbursed, collected and ocr between the
    dashboard rows of two given months (by default July to November 2022, the sales
    fall the original analysis describes); null when a value is missing or the start
    value is 0."""
    d = monthly_dashboard_frame(book, as_of, policy)
    a = d.where(F.col("month") == lit_date(start)).select(
        *[F.col(c).alias(f"a_{c}") for c in ("disbursed", "collected", "ocr")], F.lit(1).alias("k"))
    b = d.where(F.col("month") == lit_date(end)).select(
        *[F.col(c).alias(f"b_{c}") for c in ("disbursed", "collected", "ocr")], F.lit(1).alias("k"))
    spark = book.accounts.sparkSession
    base = spark.range(1).select(lit_date(start).alias("start_month"), lit_date(end).alias("end_month"),
                                 F.lit(1).alias("k"))
    j = base.join(a, "k", "left").join(b, "k", "left")

    def change(c: str) -> F.Column:
        x, y = F.col(f"a_{c}").cast("double"), F.col(f"b_{c}").cast("double")
        return F.when(x != 0, (y - x) / x)

    return j.select("start_month", "end_month", change("disbursed").alias("disbursed_change"),
                    change("collected").alias("collected_change"), change("ocr").alias("ocr_change"))


# --- health per merchant / product ---------------------------------------------------------

def _health(book: LoanBook, key: str, loans_keyed: DataFrame, as_of: dt.date, policy: Policy,
            key_map: DataFrame | None = None) -> DataFrame:
    """OCR at ``as_of`` and FPOT rate per ``key``. ``key_map`` maps the loan column
    (group_id) to the key (product_id), every match a row."""
    book = for_reports(book, policy)
    src = "group_id" if key_map is not None else key
    owed = loan_balances(book, as_of, policy, src, days=clean_account_days(book, policy)).groupBy(src).agg(
        F.sum("due_to_date").alias("due"), F.sum("paid_to_date").alias("paid"))
    fp = first_payment_on_time(book, as_of, policy, loan_cols=(src,)).where(F.col("fpot").isNotNull()).groupBy(
        src).agg(F.count_if(F.col("fpot")).alias("fp_true"), F.count(F.lit(1)).alias("fp_n"))
    parts = owed.join(fp, src, "full")
    if key_map is not None:
        parts = parts.join(key_map, src).groupBy(key).agg(
            F.sum("due").alias("due"), F.sum("paid").alias("paid"),
            F.sum("fp_true").alias("fp_true"), F.sum("fp_n").alias("fp_n"))
    else:
        parts = parts.withColumnRenamed(src, key)
    j = loans_keyed.join(parts, key, "left")
    ocr = F.try_divide(F.col("paid").cast("double"), F.nullif(F.col("due"), F.lit(0)).cast("double"))
    return j.select(key, "loans", "sales", ocr.alias("ocr"),
                    F.try_divide(F.col("fp_true").cast("double"), F.col("fp_n").cast("double")).alias("fpot_rate")
                    ).orderBy(F.col("ocr").desc_nulls_last())


def merchant_health(book: LoanBook, as_of: dt.date | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``merchant_id, loans, sales, ocr, fpot_rate`` per merchant, best OCR first."""
    as_of = as_of or policy.as_of
    ml = merchant_loans_unordered(book).select(F.col("merchant_id").alias("organization_id"), "loans",
                                               F.col("merchant_loan").alias("sales"))
    return _health(book, "organization_id", ml, as_of, policy).withColumnRenamed("organization_id", "merchant_id")


def product_health(book: LoanBook, as_of: dt.date | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``product_id, loans, sales, ocr, fpot_rate`` per product, best OCR first."""
    as_of = as_of or policy.as_of
    pg = book.pricing_groups.where(F.col("product_id").isNotNull()).select(
        F.col("id").alias("group_id"), "product_id")
    pp = product_performance(book).where(F.col("product_id").isNotNull()).select(
        "product_id", F.col("product_count").alias("loans"), "sales")
    return _health(book, "product_id", pp, as_of, policy, key_map=pg)


# --- stored tables ---------------------------------------------------------------------

def loan_fact_frame(book: LoanBook, as_of: dt.date | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One wide row per loan: merchant, product, prices, terms, money paid, unlock
    day and FPOT. Per-account results are aggregated first and joined many-to-one
    to the loan rows, so repeated loan rows stay repeated and never cross-multiply."""
    as_of = as_of or policy.as_of
    book = for_reports(book, policy)
    lt = loan_terms(book, "organization_id", "group_id", "registration_date", policy=policy)
    pg = book.pricing_groups.select(F.col("id").alias("pg_id"), "product_id")
    lt = lt.join(pg, lt["group_id"] == pg["pg_id"], "left").drop("pg_id")
    lt = _with_paid_and_unlock(book, lt, policy)
    first = first_candidates(book, policy)
    lt = lt.join(first, lt["account_id"] == first["c_account_id"], "left")
    lt = lt.withColumn("due_date", F.date_add(F.to_date("registration_date"), F.col("dp_days")))
    return lt.select(
        "account_id", F.col("organization_id").alias("merchant_id"), "product_id", "registration_date",
        "price_unlock", "price_upfront", "term_days", F.col("installments").alias("num_installments"),
        "first_installment", "lifetime_paid", "unlocked_on", fpot_expr(as_of).alias("fpot"))


def loan_fact_table(book: LoanBook, out: str, as_of: dt.date | None = None,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return _store(loan_fact_frame(book, as_of, policy), out)


def loan_terms_table(book: LoanBook, out: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Store one row of derived terms per loan and return the stored table."""
    return _store(loan_terms_table_frame(book, policy), out)


def clean_payments_table(book: LoanBook, out: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Store the clean payments partitioned by receipt month and return them. Rows of a month
    are gathered first, so no task writes a file for each month."""
    cp = clean_payments(book, policy).withColumn("receipt_month", F.date_format("effective_date", "yyyy-MM"))
    cols = ["payment_id", "account_id", "receipt_id", "effective_date", "base_amount", "is_down_payment"]
    cp.hint("rebalance", "receipt_month").write.mode("overwrite").partitionBy("receipt_month").parquet(out)
    return book.accounts.sparkSession.read.schema(cp.schema).parquet(out).select(*cols)


def cash_flow_report(book: LoanBook, out: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Store monthly collections, monthly disbursements and their comparison; return
    the comparison. Loans and payments are summed per month once for all three."""
    collected, disbursed = cut_lineage(collections_by_month(book, policy)), cut_lineage(disbursements_by_month(book))
    _store(dated_collections(collected), os.path.join(out, "monthly_collections"))
    _store(dated_disbursements(disbursed), os.path.join(out, "monthly_disbursements"))
    return _store(side_by_side(disbursed, collected), os.path.join(out, "monthly_cash_flow"))


def installment_schedule_table(book: LoanBook, out: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    from loanlens.operators.terms import installment_schedule
    return _store(installment_schedule(book, policy), out)


# --- reconciliation ----------------------------------------------------------------------

def portfolio_reconciliation(book: LoanBook, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``check, left_value, right_value, holds`` for the four cross-report identities.
    Each side is a scalar aggregate evaluated once. One side of every check adds up single
    loans or payments, so a fault in a report's own grouping shows."""
    spark = book.accounts.sparkSession
    priced = loans(book, "organization_id", "group_id", billing_cols=("price_unlock",))
    merchants = book.organizations.select(F.col("id").alias("organization_id"))
    groups = book.pricing_groups.select(F.col("id").alias("group_id"))
    checks = [
        ("disbursed_by_month", monthly_disbursements(book).agg(F.sum("monthly_disbursement")),
         priced.agg(F.sum("price_unlock"))),
        ("disbursed_by_merchant", merchant_loans_unordered(book).agg(F.sum("merchant_loan")),
         priced.join(merchants, "organization_id").agg(F.sum("price_unlock"))),
        ("sales_by_product", priced.join(groups, "group_id").agg(F.sum("price_unlock")),
         product_performance(book).agg(F.sum("sales"))),
        ("collections_by_month", monthly_collections(book, policy).agg(F.sum("monthly_collection")),
         clean_payments(book, policy).agg(F.sum("base_amount"))),
    ]
    rows = [
        spark.range(1).select(F.lit(name).alias("check"), l.scalar().cast("bigint").alias("left_value"),
                              r.scalar().cast("bigint").alias("right_value"))
        for name, l, r in checks
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.withColumn("holds", F.col("left_value").eqNullSafe(F.col("right_value")))


# --- data-quality audit ------------------------------------------------------------------

AUDIT_CHECKS: tuple[tuple[str, str], ...] = (
    *(("duplicate_id", t) for t in schemas.TABLES),
    *(("null_id", t) for t in schemas.TABLES),
    ("orphan_key", "accounts"), ("orphan_key", "payments"), ("orphan_key", "pricing_groups"),
    ("negative_amount", "receipts"), ("misdated", "receipts"),
    ("unreadable_duration", "accounts"), ("unreadable_duration", "billings"),
)


def _orphans(book: LoanBook, child: str, links: list[tuple[str, str]]) -> DataFrame:
    """Rows of ``child`` with a link to an id that its parent table lacks. The missing ids are
    found among distinct keys and stored, so that the join with the rows can be split where
    one key holds very many of them."""
    rows, orphan = book.table(child), F.lit(False)
    for key, parent in links:
        ids = book.table(parent).select(F.col("id").alias(key))
        missing = cut_lineage(rows.select(key).where(F.col(key).isNotNull()).distinct().join(ids, key, "left_anti"))
        rows = rows.join(missing.withColumnRenamed(key, f"missing_{key}"), F.col(key) == F.col(f"missing_{key}"), "left")
        orphan = orphan | F.col(f"missing_{key}").isNotNull()
    return rows.where(orphan).select(book.table(child).columns)


def flagged_rows(book: LoanBook) -> DataFrame:
    """``check, table_name, id, row``: every row that an audit check flags, whole and as JSON.
    All rows of a repeated id are flagged."""
    found: list[tuple[str, str, DataFrame]] = []
    for name, table in book.tables().items():
        repeated = cut_lineage(table.where("id IS NOT NULL").groupBy("id").count().where("count > 1").select("id"))
        found.append(("duplicate_id", name, table.join(repeated, "id", "left_semi")))
        found.append(("null_id", name, table.where("id IS NULL")))
    found += [
        ("orphan_key", "accounts", _orphans(book, "accounts", [
            ("billing_id", "billings"), ("organization_id", "organizations"), ("group_id", "pricing_groups")])),
        ("orphan_key", "payments", _orphans(book, "payments", [("receipt_id", "receipts"), ("account_id", "accounts")])),
        ("orphan_key", "pricing_groups", _orphans(book, "pricing_groups", [("product_id", "products")])),
        ("negative_amount", "receipts", book.receipts.where("amount < 0")),
        ("misdated", "receipts", book.receipts.where(in_year("effective_when", audit.MISDATED_YEAR))),
    ]
    for name, text in (("accounts", "nominal_term"), ("billings", "down_payment_period")):
        found.append(("unreadable_duration", name, book.table(name).where(F.col(text).isNotNull() & duration_days(text).isNull())))
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(check).alias("check"), F.lit(name).alias("table_name"), "id",
                    F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("row"))
        for check, name, rows in found])


def data_quality_audit(book: LoanBook, out: str) -> DataFrame:
    """Run every audit check in one job: store the flagged rows (partitioned by
    check) and the per-check counts, and return the counts. Input tables are only
    read."""
    spark: SparkSession = book.accounts.sparkSession
    flagged = _store(flagged_rows(book), os.path.join(out, "flagged_rows"), partition_by=("check",))
    # A repeated id counts once, any other row by itself.
    repeated = F.col("check") == "duplicate_id"
    counts = flagged.groupBy("check", "table_name", F.when(repeated, F.col("id")).alias("repeated_id")).agg(
        F.when(repeated, 1).otherwise(F.count("*")).alias("n")).groupBy("check", "table_name").agg(F.sum("n").alias("flagged"))
    spec = spark.createDataFrame(list(AUDIT_CHECKS), "check string, table_name string")
    res = spec.join(counts, ["check", "table_name"], "left").select(
        "check", "table_name", F.coalesce("flagged", F.lit(0).cast("bigint")).alias("flagged"))
    return _store(res, os.path.join(out, "check_counts"))


# --- SQL statements (DuckDB) that state what the reports return -----------------------------

LOAN_TERMS_TABLE_SQL = f"""
SELECT a.id AS account_id, b.id AS billing_id, b.price_unlock - b.price_upfront AS principal,
       {interest_sql('b')} AS interest, CAST({amount_due_sql('b')} AS BIGINT) AS amount_due,
       CAST({days_sql('a.nominal_term')} // 30 AS INTEGER) AS installments,
       {first_installment_sql('a', 'b')} AS first_installment,
       CAST(b.created_when AS DATE) AS down_payment_date,
       CAST(CAST(b.created_when AS DATE) + INTERVAL 30 DAY AS DATE) AS first_payment_date,
       CAST(round(CAST({days_sql('a.nominal_term')} AS DECIMAL(20,6))
            / day(last_day(CAST(a.registration_date AS DATE))), 1) AS DECIMAL(38,1)) AS duration_months
FROM accounts a JOIN billings b ON a.billing_id = b.id
"""

PORTFOLIO_RECONCILIATION_SQL = f"""
WITH c AS (
  SELECT 'disbursed_by_month' AS "check",
         (SELECT sum(monthly_disbursement) FROM ({MONTHLY_DISBURSEMENTS_SQL})) AS l,
         (SELECT sum(b.price_unlock) FROM accounts a JOIN billings b ON a.billing_id = b.id) AS r
  UNION ALL
  SELECT 'disbursed_by_merchant', (SELECT sum(merchant_loan) FROM ({MERCHANT_LOANS_SQL})),
         (SELECT sum(b.price_unlock) FROM organizations o JOIN accounts a ON o.id = a.organization_id
          JOIN billings b ON a.billing_id = b.id)
  UNION ALL
  SELECT 'sales_by_product', (SELECT sum(sales) FROM ({GROUP_PERFORMANCE_SQL})),
         (SELECT sum(sales) FROM ({PRODUCT_PERFORMANCE_SQL}))
  UNION ALL
  SELECT 'collections_by_month', (SELECT sum(monthly_collection) FROM ({MONTHLY_COLLECTIONS_SQL})),
         (SELECT sum(base_amount) FROM ({CLEAN_PAYMENTS_SQL})))
SELECT "check", CAST(l AS BIGINT) AS left_value, CAST(r AS BIGINT) AS right_value,
       l IS NOT DISTINCT FROM r AS holds FROM c
"""


def _audit_sql() -> str:
    parts = []
    for t in schemas.TABLES:
        parts.append(f"SELECT 'duplicate_id' AS \"check\", '{t}' AS table_name, (SELECT count(*) FROM "
                     f"(SELECT id FROM {t} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS flagged")
        parts.append(f"SELECT 'null_id', '{t}', (SELECT count(*) FROM {t} WHERE id IS NULL)")

    def orphan(child: str, links: list[tuple[str, str]]) -> str:
        cond = " OR ".join(f"({k} IS NOT NULL AND {k} NOT IN (SELECT id FROM {p} WHERE id IS NOT NULL))"
                           for k, p in links)
        return f"SELECT 'orphan_key', '{child}', (SELECT count(*) FROM {child} WHERE {cond})"

    parts.append(orphan("accounts", [("billing_id", "billings"), ("organization_id", "organizations"),
                                     ("group_id", "pricing_groups")]))
    parts.append(orphan("payments", [("receipt_id", "receipts"), ("account_id", "accounts")]))
    parts.append(orphan("pricing_groups", [("product_id", "products")]))
    parts.append("SELECT 'negative_amount', 'receipts', (SELECT count(*) FROM receipts WHERE amount < 0)")
    parts.append("SELECT 'misdated', 'receipts', (SELECT count(*) FROM receipts WHERE year(effective_when) = 1900)")
    parts.append(f"SELECT 'unreadable_duration', 'accounts', (SELECT count(*) FROM accounts "
                 f"WHERE nominal_term IS NOT NULL AND {days_sql('nominal_term')} IS NULL)")
    parts.append(f"SELECT 'unreadable_duration', 'billings', (SELECT count(*) FROM billings "
                 f"WHERE down_payment_period IS NOT NULL AND {days_sql('down_payment_period')} IS NULL)")
    body = " UNION ALL ".join(parts)
    return f'SELECT "check", table_name, CAST(flagged AS BIGINT) AS flagged FROM ({body})'


DATA_QUALITY_AUDIT_SQL = _audit_sql()

MONTHLY_DASHBOARD_SQL = f"""
WITH dis AS (SELECT CAST(date_trunc('month', b.created_when) AS DATE) AS month, sum(b.price_unlock) AS disbursed
             FROM accounts a JOIN billings b ON a.billing_id = b.id WHERE b.created_when IS NOT NULL GROUP BY 1),
col AS (SELECT CAST(date_trunc('month', effective_date) AS DATE) AS month, sum(base_amount) AS collected
        FROM ({CLEAN_PAYMENTS_SQL}) GROUP BY 1),
months AS (SELECT CAST(unnest(generate_series(CAST(min(m) AS TIMESTAMP), TIMESTAMP '2023-08-01', INTERVAL 1 MONTH))
                       AS DATE) AS month
           FROM (SELECT month AS m FROM dis UNION ALL SELECT month FROM col)),
ocr AS ({OVERALL_COLLECTION_RATE_SQL}),
fp AS (SELECT CAST(date_trunc('month', due_date) AS DATE) AS month, avg(CAST(fpot AS DOUBLE)) AS fpot_rate
       FROM ({FIRST_PAYMENT_ON_TIME_SQL}) WHERE fpot IS NOT NULL GROUP BY 1)
SELECT months.month, CAST(dis.disbursed AS BIGINT) AS disbursed, CAST(col.collected AS BIGINT) AS collected,
       ocr.ocr, fp.fpot_rate
FROM months LEFT JOIN dis ON months.month = dis.month LEFT JOIN col ON months.month = col.month
LEFT JOIN ocr ON months.month = ocr.month LEFT JOIN fp ON months.month = fp.month
"""

MONTHLY_TREND_SQL = f"""
WITH d AS ({MONTHLY_DASHBOARD_SQL}),
l AS (SELECT d.*, p.disbursed AS pd, p.collected AS pc, p.ocr AS po
      FROM d LEFT JOIN d p ON p.month = CAST(d.month - INTERVAL 1 MONTH AS DATE))
SELECT month,
       CASE WHEN pd <> 0 THEN (CAST(disbursed AS DOUBLE) - pd) / pd END AS disbursed_change,
       CASE WHEN pc <> 0 THEN (CAST(collected AS DOUBLE) - pc) / pc END AS collected_change,
       CASE WHEN po <> 0 THEN (ocr - po) / po END AS ocr_change
FROM l
"""


def _health_sql(key: str, key_expr: str, join: str, rows_sql: str) -> str:
    return f"""
WITH lo AS (
  SELECT {key_expr} AS k, a.id AS account_id, CAST(a.registration_date AS DATE) AS r, b.price_unlock AS price,
         {days_sql('a.nominal_term')} AS t
  FROM accounts a JOIN billings b ON a.billing_id = b.id {join}
  WHERE a.registration_date IS NOT NULL AND b.price_unlock IS NOT NULL AND {days_sql('a.nominal_term')} > 0
    AND CAST(a.registration_date AS DATE) <= DATE '2023-08-31'),
cp AS ({CLEAN_PAYMENTS_SQL}),
due AS (SELECT k, sum((CAST(price AS HUGEINT) * 100 * least(t, datediff('day', r, DATE '2023-08-31'))) // t) AS cents
        FROM lo GROUP BY k),
paid AS (SELECT lo.k, sum(m.base_amount) AS paid FROM lo JOIN ({ACCOUNT_MONEY_SQL}) m ON m.account_id = lo.account_id
         AND m.effective_date <= DATE '2023-08-31' GROUP BY lo.k),
fpl AS (SELECT {key_expr} AS k, a.id AS account_id,
               CAST(CAST(a.registration_date AS DATE) + {days_sql('b.down_payment_period')} AS DATE) AS due_date,
               {days_sql('a.nominal_term')} AS t, b.price_unlock AS price
        FROM accounts a JOIN billings b ON a.billing_id = b.id {join}),
firsts AS (
  SELECT account_id, effective_date, base_amount FROM (
    SELECT account_id, effective_date, base_amount,
           row_number() OVER (PARTITION BY account_id ORDER BY effective_date, payment_id, base_amount) AS rn
    FROM cp WHERE NOT coalesce(is_down_payment, false)) WHERE rn = 1),
fp AS (SELECT k, avg(CAST(fpot AS DOUBLE)) AS fpot_rate FROM (
         SELECT fpl.k, CASE WHEN fpl.due_date IS NULL OR fpl.t IS NULL OR fpl.price IS NULL OR fpl.t = 0
                                 OR fpl.due_date > DATE '2023-08-31' THEN NULL
                            WHEN f.account_id IS NULL THEN false
                            ELSE f.effective_date <= fpl.due_date AND f.base_amount * fpl.t >= fpl.price END AS fpot
         FROM fpl LEFT JOIN firsts f ON fpl.account_id = f.account_id) WHERE fpot IS NOT NULL GROUP BY k),
rows AS ({rows_sql})
SELECT rows.{key}, rows.loans, rows.sales,
       CAST(coalesce(paid.paid, 0) AS DOUBLE) / NULLIF(CAST(due.cents AS DOUBLE) / 100.0, 0) AS ocr, fp.fpot_rate
FROM rows LEFT JOIN due ON rows.{key} = due.k LEFT JOIN paid ON rows.{key} = paid.k LEFT JOIN fp ON rows.{key} = fp.k
"""


MERCHANT_HEALTH_SQL = _health_sql(
    "merchant_id", "a.organization_id", "",
    "SELECT o.id AS merchant_id, CAST(count(*) AS BIGINT) AS loans, CAST(sum(b.price_unlock) AS BIGINT) AS sales "
    "FROM organizations o JOIN accounts a ON o.id = a.organization_id JOIN billings b ON a.billing_id = b.id "
    "GROUP BY o.id")

PRODUCT_HEALTH_SQL = _health_sql(
    "product_id", "g.product_id", "JOIN pricing_groups g ON a.group_id = g.id",
    "SELECT g.product_id, CAST(count(*) AS BIGINT) AS loans, CAST(sum(b.price_unlock) AS BIGINT) AS sales "
    "FROM accounts a JOIN pricing_groups g ON a.group_id = g.id JOIN billings b ON a.billing_id = b.id "
    "WHERE g.product_id IS NOT NULL GROUP BY g.product_id")

LOAN_FACT_TABLE_SQL = f"""
WITH cp AS ({CLEAN_PAYMENTS_SQL}),
run AS (SELECT account_id, effective_date,
               sum(base_amount) OVER (PARTITION BY account_id ORDER BY effective_date, payment_id
                                      ROWS UNBOUNDED PRECEDING) AS cum FROM cp),
tot AS (SELECT account_id, sum(base_amount) AS paid FROM cp GROUP BY account_id),
firsts AS (
  SELECT account_id, effective_date, base_amount FROM (
    SELECT account_id, effective_date, base_amount,
           row_number() OVER (PARTITION BY account_id ORDER BY effective_date, payment_id, base_amount) AS rn
    FROM cp WHERE NOT coalesce(is_down_payment, false)) WHERE rn = 1),
lo AS (
  SELECT a.id AS account_id, a.organization_id AS merchant_id, g.product_id, a.registration_date,
         b.price_unlock, b.price_upfront, {days_sql('a.nominal_term')} AS term_days,
         CAST({days_sql('a.nominal_term')} // 30 AS INTEGER) AS num_installments,
         {first_installment_sql('a', 'b')} AS first_installment,
         CAST(CAST(a.registration_date AS DATE) + {days_sql('b.down_payment_period')} AS DATE) AS due_date
  FROM accounts a JOIN billings b ON a.billing_id = b.id LEFT JOIN pricing_groups g ON a.group_id = g.id)
SELECT lo.account_id, lo.merchant_id, lo.product_id, lo.registration_date, lo.price_unlock, lo.price_upfront,
       lo.term_days, lo.num_installments, lo.first_installment,
       CAST(coalesce(tot.paid, 0) AS BIGINT) AS lifetime_paid,
       (SELECT min(run.effective_date) FROM run WHERE run.account_id = lo.account_id
         AND run.cum > lo.price_unlock) AS unlocked_on,
       CASE WHEN lo.due_date IS NULL OR lo.term_days IS NULL OR lo.price_unlock IS NULL OR lo.term_days = 0
                 OR lo.due_date > DATE '2023-08-31' THEN NULL
            WHEN f.account_id IS NULL THEN false
            ELSE f.effective_date <= lo.due_date AND f.base_amount * lo.term_days >= lo.price_unlock END AS fpot
FROM lo LEFT JOIN tot ON lo.account_id = tot.account_id LEFT JOIN firsts f ON lo.account_id = f.account_id
"""

DASHBOARD_CHANGE_SQL = f"""
WITH d AS ({MONTHLY_DASHBOARD_SQL}),
a AS (SELECT * FROM d WHERE month = DATE '2022-07-01'), b AS (SELECT * FROM d WHERE month = DATE '2022-11-01')
SELECT DATE '2022-07-01' AS start_month, DATE '2022-11-01' AS end_month,
       (SELECT CASE WHEN a.disbursed <> 0 THEN (CAST(b.disbursed AS DOUBLE) - a.disbursed) / a.disbursed END
        FROM a, b) AS disbursed_change,
       (SELECT CASE WHEN a.collected <> 0 THEN (CAST(b.collected AS DOUBLE) - a.collected) / a.collected END
        FROM a, b) AS collected_change,
       (SELECT CASE WHEN a.ocr <> 0 THEN (b.ocr - a.ocr) / a.ocr END FROM a, b) AS ocr_change
"""
