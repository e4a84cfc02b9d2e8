"""Account versions, whatever the order of the log, and the accounts as of a day."""

import datetime as dt
import os

import oracle
from folders import sf_dir
from golden import D, golden_book
from loanlens import schemas
from loanlens.book import read_table
from loanlens.operators import history, portfolio

DAY = dt.date(2023, 1, 10)


def change(number, when, account, merchant, term='{"days": 90}'):
    return (number, when, 20, account, 1, None, 1, D(2022, 1, 1), D(2022, 1, 1), account, merchant, False, 0, term)


def log(spark):
    return spark.createDataFrame([
        change(1, D(2023, 1, 1), 1, 1), change(2, D(2023, 1, 20), 1, 3), change(3, D(2023, 1, 10), 1, 2),  # the last one came late
        change(4, D(2023, 1, 10), 1, 2), change(5, D(2023, 4, 1), 1, None, ""),  # the same time again, and a gap of months
        change(6, None, 1, 9), change(7, D(2023, 1, 5), None, 9), change(8, D(2023, 1, 10, 23, 59, 59), 2, 1), change(9, D(2023, 1, 11), 3, 1),
    ], schemas.ACCOUNT_CHANGES)


def test_versions_take_their_place_in_time(spark, tmp_path):
    out = str(tmp_path)
    for _ in range(2):  # a rerun replaces the tables
        found = history.account_history(log(spark), out)
    rows = sorted((r.id, r.valid_from, r.valid_to, r.organization_id) for r in found.collect())
    assert rows == [
        (1, D(2023, 1, 1), D(2023, 1, 10), 1), (1, D(2023, 1, 10), D(2023, 1, 20), 2), (1, D(2023, 1, 20), D(2023, 4, 1), 3),
        (1, D(2023, 4, 1), None, None), (2, D(2023, 1, 10, 23, 59, 59), None, 1), (3, D(2023, 1, 11), None, 1)]
    assert [r.nominal_term for r in found.where("valid_from = '2023-04-01'").collect()] == [""]
    assert sorted(r.change_id for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()) == [6, 7]


def test_accounts_as_of_a_day(spark, tmp_path):
    found = history.account_history(log(spark), str(tmp_path))
    on = lambda day: {r.id: r.organization_id for r in history.accounts_as_of(found, day).collect()}
    assert on(dt.date(2022, 12, 31)) == {}
    assert on(dt.date(2023, 1, 9)) == {1: 1}
    assert on(DAY) == {1: 2, 2: 1}  # with changes made on the day itself
    assert on(dt.date(2023, 6, 1)) == {1: None, 2: 1, 3: 1}


def test_reports_of_an_earlier_day(spark, tmp_path):
    found = history.account_history(log(spark), str(tmp_path))
    book = history.book_as_of(golden_book(spark), found, DAY)
    assert {r.merchant_id: r.merchant_loan for r in portfolio.merchant_loans(book).collect()} == {2: 20000, 1: 4650}


def test_days_skip_partitions_that_had_ended(spark, tmp_path):
    plan = history.stored_accounts_as_of(log(spark), str(tmp_path), dt.date(2023, 3, 31))._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(ended" in plan


def test_history_of_whole_logs_matches_sql(spark, tmp_path):
    for name in ("sf0.01", "odd"):
        changes, con = read_table(spark, sf_dir(name), "account_changes"), oracle.duck(sf_dir(name))
        oracle.assert_same(history.account_history(changes, str(tmp_path / name)), con, history.ACCOUNT_HISTORY_SQL)
        oracle.assert_same(history.stored_accounts_as_of(changes, str(tmp_path / (name + "-day"))), con, history.ACCOUNTS_AS_OF_SQL)
