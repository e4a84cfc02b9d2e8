"""Empty books, changed input, differing time zones and failed merges."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from loanlens import schemas
from loanlens.book import LoanBook
from loanlens.functions.expressions import year_range
from loanlens.operators import portfolio
from loanlens.plans import dedup, reports
from loanlens.streaming import accounts


@pytest.fixture
def empty_book(spark):
    return LoanBook(**{t: spark.createDataFrame([], schemas.SCHEMAS[t]) for t in schemas.TABLES})


def test_empty_book(empty_book, tmp_path):
    assert tuple(portfolio.price_profile(empty_book).first()) == (0, None, None)
    assert reports.clean_payments_table(empty_book, str(tmp_path / "clean")).count() == 0
    counts = reports.data_quality_audit(empty_book, str(tmp_path / "audit")).collect()
    assert len(counts) == len(reports.AUDIT_CHECKS) and not any(r.flagged for r in counts)


def test_dedup_counts_the_ids_of_its_own_input(book_small, tmp_path):
    dedup.dedup_loan_book(book_small, str(tmp_path)).collect()
    two = book_small.accounts.where("id IN (8, 9)").distinct()
    kept = {r.table_name: r.ids_kept for r in dedup.dedup_loan_book(LoanBook.from_tables(book_small.tables() | {"accounts": two}), str(tmp_path)).collect()}
    assert kept["accounts"] == two.groupBy("id").count().where("count = 1").count()


def test_year_bounds_do_not_depend_on_the_process_zone(spark, monkeypatch):
    rows = spark.sql("SELECT timestamp_ntz'2021-12-31 23:30:00' AS t UNION ALL SELECT timestamp_ntz'2022-01-01 00:00:00'")
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert [r.t for r in rows.where(year_range("t", (2022,))).collect()] == [dt.datetime(2022, 1, 1)]
    finally:
        monkeypatch.undo()
        time.tzset()


def test_failed_merge_leaves_the_stored_accounts(spark, book_small, tmp_path):
    path = str(tmp_path / "accounts")
    rows = book_small.accounts.where("id IN (8, 9)").select(F.lit(1).cast("long").alias("change_id"), F.col("created_when").alias("modified_when"), "*")
    accounts.apply_changes(rows, 0, str(tmp_path))
    before = sorted(os.listdir(path))
    for folder in before:  # damage one stored file, so that the merge can't read it
        if folder.startswith("id_range="):
            file = next(x for x in os.listdir(os.path.join(path, folder)) if x.startswith("part-"))
            with open(os.path.join(path, folder, file), "r+b") as f:
                f.truncate(10)
    with pytest.raises(Exception):
        accounts.apply_changes(rows, 1, str(tmp_path))
    assert sorted(os.listdir(path)) == before and len(before) > 1
