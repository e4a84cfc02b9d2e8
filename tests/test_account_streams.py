"""Streams over the logs: the same result whatever the batches, and nothing counted twice."""

import datetime as dt
import os

import pytest

import oracle
from folders import sf_dir
from golden import D, LOANS, book_from, golden_book, tables
from loanlens import schemas
from loanlens.book import LoanBook
from loanlens.streaming import accounts, alerts


def change(number, when, account, merchant, billing):
    return (number, when, 20, account, 1, None, 1, D(2022, 1, 1), D(2022, 1, 1), billing, merchant, False, 0, None)


LOG = [
    change(1, D(2023, 1, 1), 1, 1, 1), change(2, D(2023, 1, 1), 2, 1, 2), change(3, D(2023, 1, 9), 1, 2, 1),  # moves to merchant 2
    change(4, D(2023, 1, 5), 1, 3, 3),  # older, but logged later
    change(5, D(2023, 1, 9), 1, 2, 3), change(6, None, 2, 3, 3), change(7, None, 3, None, 4), change(8, D(2023, 2, 1), None, 1, 1),
]


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("files", [[LOG], [[x] for x in LOG], [LOG[4:], LOG[2:4], LOG[:2]], [[], LOG]], ids=["one", "single", "backwards", "empty first"])
def test_newest_version_wins(spark, tmp_path, files):
    path = lambda name: str(tmp_path / name)
    book = golden_book(spark)
    for rows in files:
        land(spark, rows, schemas.ACCOUNT_CHANGES, path("landing"))
        current = accounts.account_upsert_stream(spark, path("landing"), path("out"), path("progress"))
        sales = accounts.merchant_sales_stream(spark, path("landing"), book.billings, path("sales"), path("sales progress"))
    assert sorted((r.id, r.organization_id, r.billing_id) for r in current.collect()) == [(1, 2, 3), (2, 1, 2), (3, None, 4)]
    assert {(r.merchant_id, r.month, r.loans, r.sales) for r in sales.collect()} == {
        (2, dt.date(2023, 2, 1), 1, 13002), (1, dt.date(2022, 7, 1), 1, 4650), (None, dt.date(2022, 8, 1), 1, 30000)}


def test_a_batch_that_runs_again_replaces_the_same_versions(spark, tmp_path):
    first, second = (spark.createDataFrame(x, schemas.ACCOUNT_CHANGES) for x in (LOG[:2], LOG[2:]))
    accounts.apply_changes(first, 0, str(tmp_path))
    replaced = [sorted((r.id, r.organization_id, r.old.organization_id if r.old else None) for r in accounts.apply_changes(second, 1, str(tmp_path)).collect())
                for _ in range(2)]
    assert replaced == [[(1, 2, 1), (3, None, None)]] * 2


DELIVERIES = [  # delivery, received, receipt; account 2 owes 4 more installments of 608 from 2022-09-07 on
    (1, D(2022, 9, 7, 23), 9), (2, D(2022, 9, 8), 9), (3, None, 10), (4, D(2022, 10, 8), 10), (5, D(2022, 12, 1), 99)]


# Runs on different days: the last one that is over, and what has arrived since the run before.
RUNS = [(dt.date(2022, 9, 7), DELIVERIES[:1]), (dt.date(2022, 9, 20), DELIVERIES[1:3]), (dt.date(2022, 11, 30), DELIVERIES[3:]), (dt.date(2022, 12, 31), [])]


@pytest.mark.parametrize("runs", [[(dt.date(2022, 12, 31), DELIVERIES)], RUNS], ids=["one", "several"])
def test_alerts_when_a_due_day_ends_unpaid(spark, tmp_path, runs):
    path = lambda name: str(tmp_path / name)
    rows = tables({2: LOANS[2]})
    book = book_from(spark, rows)
    expected = expected_alerts(rows)
    for last_day, part in runs:
        land(spark, [(n, when, receipt, "KES", when, "cash", 0) for n, when, receipt in part], schemas.RECEIPT_DELIVERIES, path("landing"))
        found = alerts.missed_installment_alerts(
            spark, path("landing"), book, path("out"), path("progress"), dt.date(2022, 9, 1), last_day)
    assert {(r.installment, r.due_date): r.short_by for r in found.collect()} == expected
    assert found.count() == len(expected) > 0


def expected_alerts(rows):
    """Walk through the days: money counts from its first delivery, or its date before September."""
    price, days = 4650 - 1000, 7
    due = price + round(price * days * 0.05 / 365)
    each = round(due / 6)
    received = {9: dt.date(2022, 9, 7), 10: dt.date(2022, 10, 8)}
    money = {6: (dt.date(2022, 8, 31), 600), 9: (received[9], 1000), 10: (received[10], 2100)}
    found = {}
    for i in range(1, 7):
        day = dt.date(2022, 8, 8) + dt.timedelta(days=30 * (i - 1))
        total = due if i == 6 else i * each
        paid = sum(amount for when, amount in money.values() if when <= day)
        if dt.date(2022, 9, 1) <= day <= dt.date(2022, 12, 31) and paid < total:
            found[i, day] = total - paid
    return found


def test_alerts_of_whole_logs_match_sql(spark, tmp_path):
    folder = sf_dir("odd")
    found = alerts.missed_installment_alerts(
        spark, os.path.join(folder, "receipt_deliveries.parquet*"), LoanBook.from_parquet(spark, folder), str(tmp_path / "out"), str(tmp_path / "progress"))
    oracle.assert_same(found, oracle.duck(folder), alerts.MISSED_INSTALLMENT_ALERTS_SQL)
