"""Expression rules and edge cases, one at a time, on rows built in the test."""

import datetime as dt

from golden import LOANS, book_from, tables
from loanlens.functions.expressions import base_amount, duration_days, month_name, valid_amount
from loanlens.operators import audit, cashflow, kpis, terms

D = dt.datetime


def test_duration_days(spark):
    texts = ['{"days":30}', '{"days":  30 }', '{"days" : 30}', '{"weeks": 4}', '{"days": -5}', '', None,
             '{"days": 99999999999}', 'x "days": 12, "days": 40']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(duration_days("t").alias("d")).collect()
    assert [r.d for r in rows] == [30, 30, None, None, None, None, None, None, 12]


def test_currency_and_amount_rules(spark):
    df = spark.createDataFrame(
        [("USD", D(1900, 1, 1), 7), ("USD", D(2024, 2, 1), 7), ("USD", D(2023, 5, 1), 30_000_000),
         ("usd", D(2022, 5, 1), 7), ("USD ", D(2022, 5, 1), 7), ("USD", D(2022, 5, 1), 7), ("USD", None, 7)],
        "c string, w timestamp_ntz, a bigint")
    got = [r.b for r in df.select(base_amount("a", "c", "w").alias("b")).collect()]
    assert got == [7, 7, 3_300_000_000, 7, 7, 700, 7]
    vals = spark.createDataFrame([(0,), (-1,), (None,)], "a bigint").select(valid_amount("a").alias("v")).collect()
    assert [r.v for r in vals] == [True, False, None]


def test_month_name_is_padded(spark):
    df = spark.createDataFrame([(D(2022, 6, 3),), (D(2022, 9, 3),)], "w timestamp_ntz")
    assert [r.m for r in df.select(month_name("w").alias("m")).collect()] == ["June     ", "September"]


def test_short_term_has_no_installment(spark):
    loans = dict(LOANS)
    loans[1] = (1, 20, D(2022, 6, 15), 29, D(2022, 6, 15), 2000, 20000, 30)
    book = book_from(spark, tables(loans=loans))
    n = {r.account_id: r.num_installments for r in terms.installment_count(book).collect()}
    fi = {r.account_id: r.first_installment_amount for r in terms.first_installment_amount(book).collect()}
    assert n[1] == 0 and fi[1] is None


def test_null_upfront_keeps_every_receipt(spark):
    rows = tables()
    rows["billings"] = [r if r[0] != 3 else (3, r[1], r[2], None, 1, r[5], r[6]) for r in rows["billings"]]
    book = book_from(spark, rows)
    june = [r for r in kpis.upfront_matched_collection_rate(book).collect() if r.month == "August   "]
    # With a null upfront price nothing is excluded: August collects 6100 against 2294 due.
    assert june[0].collection_rate == 3.0


def test_shared_receipt_counts_twice(spark):
    rows = tables()
    rows["payments"].append((13, "confirmed", 12, 4, "PAYMENT", False, False))
    book = book_from(spark, rows)
    coll = {r.account_id: r.collected_payment for r in cashflow.account_collections(book).collect()}
    assert coll[4] == 5000
    assert [tuple(r) for r in audit.shared_receipts(book).collect()] == [(12, 2)]


def test_repeated_account_rows_multiply(spark):
    rows = tables()
    rows["accounts"].append(rows["accounts"][3])
    book = book_from(spark, rows)
    coll = {r.account_id: r.collected_payment for r in cashflow.account_collections(book).collect()}
    assert coll[4] == 5000
    assert {(r.table_name, r.id, r.copies) for r in audit.duplicate_keys(book).collect()} == {("accounts", 4, 2)}
    assert audit.conflicting_duplicates(book).count() == 0


def test_empty_tables(spark):
    book = book_from(spark, {})
    assert [tuple(r) for r in audit.misdated_total(book).collect()] == [(None,)]
    assert [tuple(r) for r in audit.misdated_count(book).collect()] == [(0,)]
    assert [tuple(r) for r in cashflow.portfolio_totals(book).collect()] == [(None, None)]
    assert kpis.overall_collection_rate(book).count() == 0


def test_misdated_and_negative_receipts(spark):
    book = book_from(spark, tables())
    assert [tuple(r) for r in audit.negative_receipts(book).collect()] == [(8, -99999999)]
    assert [tuple(r) for r in audit.misdated_total(book).collect()] == [(400,)]
    assert sorted(r.year for r in audit.fiscal_years(book).collect()) == [1900, 2022, 2023]
    reasons = {(r.table_name, r.id, r.reason) for r in audit.invalid_values(book).collect()}
    assert reasons == {("receipts", 8, "negative_amount"), ("receipts", 7, "misdated")}


def test_orphans(spark):
    rows = tables()
    rows["payments"].append((14, "confirmed", 999, 77, "PAYMENT", False, False))
    book = book_from(spark, rows)
    got = {(r.link, r.id, r.missing_key) for r in audit.orphan_keys(book).collect()}
    assert got == {("payments.receipt_id → receipts.id", 14, 999), ("payments.account_id → accounts.id", 14, 77)}
    unl = audit.unlinked_receipts(book_from(spark, {**tables(), "payments": tables()["payments"][:-1]}))
    assert [r.id for r in unl.collect()] == [12]
