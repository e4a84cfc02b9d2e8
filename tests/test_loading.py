"""Text exports with damaged lines, analyses of stored books, and consistent books."""

import datetime as dt

import oracle
import pytest
from folders import sf_dir
from golden import golden_book

from loanlens import schemas
from loanlens.book import LoanBook
from loanlens.operators import cashflow
from loanlens.plans import consistent, dedup
from loanlens.session import cut_lineage
from loanlens.sources import delimited, store


def _exports(spark, folder):
    for name, table in golden_book(spark).tables().items():
        delimited.write_text_export(table.coalesce(1), f"{folder}/{name}.csv")


def test_damaged_lines_are_set_aside_with_their_file(spark, tmp_path):
    _exports(spark, tmp_path)
    # Made-up damage: a lacking field, a field too many and an amount that is no number.
    (tmp_path / "receipts.csv" / "late.csv").write_text(
        "id,currency,effective_when,type,amount\n50,KES,2022-08-01 00:00:00.000000,cash\n"
        "51,KES,2022-08-01 00:00:00.000000,cash,5,x\n52,KES,2022-08-01 00:00:00.000000,cash,five\n")
    for _ in range(2):
        rows = delimited.text_folder_cash_flow(spark, str(tmp_path), str(tmp_path / "out"), dt.date(2022, 8, 1), dt.date(2022, 12, 1))
        # August: 20 dollars at 100, and 1000, 600 and 2500 shillings; billing 4 was sold then.
        assert [tuple(r) for r in rows.collect()] == [
            (dt.date(2022, 8, 1), 30000, 6100), (dt.date(2022, 9, 1), None, 1000), (dt.date(2022, 10, 1), None, 2100),
            (dt.date(2022, 11, 1), None, None), (dt.date(2022, 12, 1), None, None)]
    bad = spark.read.parquet(str(tmp_path / "out" / "quarantine" / "receipts")).collect()
    assert sorted(r.id for r in bad) == ["50", "51", "52"] and all(r.file.endswith("late.csv") for r in bad)


def test_other_headers_are_an_error(spark, tmp_path):
    (tmp_path / "products.csv").write_text("id,name,unit_type,created_when\n1,phone,smartphone,\n")
    with pytest.raises(Exception, match="header does not conform"):
        delimited.read_text_export(spark, "products", str(tmp_path / "products.csv")).collect()


def test_stored_book_reads_only_the_months_asked_for(spark, tmp_path):
    book = golden_book(spark)
    store.ingest_loan_book(book, str(tmp_path)).collect()
    whole = cashflow.monthly_collections(store.stored_book(spark, str(tmp_path))).collect()
    assert whole == cashflow.monthly_collections(book).collect()
    august = store.stored_book(spark, str(tmp_path), dt.date(2022, 8, 1), dt.date(2022, 8, 31))
    plan = august.receipts._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(receipt_month" in plan
    assert [r.monthly_collection for r in cashflow.monthly_collections(august).collect()] == [6100]


def test_consistent_book_keeps_all_of_its_own_rows(spark, tmp_path):
    folder = sf_dir("sf0.001")
    counts = consistent.consistent_loan_book(LoanBook.from_parquet(spark, folder), str(tmp_path / "once"))
    oracle.assert_same(counts, oracle.duck(folder), consistent.CONSISTENT_LOAN_BOOK_SQL)
    again = consistent.consistent_loan_book(store.stored_book(spark, str(tmp_path / "once" / "tables")), str(tmp_path / "twice"))
    rows = again.collect()
    assert len(rows) == len(schemas.TABLES) and all(r.rows_in == r.kept for r in rows)


def test_judging_a_table_without_repeats_stores_no_copy_of_it(spark, monkeypatch):
    stored = []

    def count_and_store(rows):
        stored.append(rows.count())
        return cut_lineage(rows)

    monkeypatch.setattr(consistent, "cut_lineage", count_and_store)
    monkeypatch.setattr(dedup, "cut_lineage", count_and_store)
    table = golden_book(spark).receipts
    assert consistent._judged(table, []).where("reason IS NULL AND copies = 1").count() == table.count()
    assert sum(stored) == 0
