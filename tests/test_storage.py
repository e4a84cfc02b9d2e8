"""Storage jobs: typed ingest, round trip, delimited text with awkward text, keyed
deduplication; reruns replace instead of appending."""

import datetime as dt
import gzip
import os
import tempfile

from pyspark.sql import functions as F

from golden import book_from, tables
from loanlens.plans import dedup
from loanlens.schemas import RECEIPTS
from loanlens.sources import delimited, store

D = dt.datetime


def awkward_tables():
    rows = tables()
    # Made-up merchant names that stress the text format: separators, quotes, line
    # breaks, spaces at the ends, non-ASCII text and a blank name.
    rows["organizations"] = [
        (1, ' Sashu, "Mobile" Ltd ', True, D(2020, 1, 2, 3, 4, 5, 123456), None, "KES", 1, "Gold "),
        (2, "Ripo Phones\nand Accessories", False, None, 7, "KES", None, None),
        (3, "Électro Café – Nairobi ", None, D(2019, 5, 13), 9, "  ", 2, "bronze"),
    ]
    rows["accounts"].append(rows["accounts"][0])
    return rows


def test_ingest_and_rerun(spark):
    book = book_from(spark, awkward_tables())
    out = tempfile.mkdtemp(prefix="ingest-")
    first = {r.table_name: (r.rows_read, r.rows_written) for r in store.ingest_loan_book(book, out).collect()}
    again = {r.table_name: (r.rows_read, r.rows_written) for r in store.ingest_loan_book(book, out).collect()}
    assert first == again
    assert first["accounts"] == (5, 5) and first["receipts"] == (12, 12)
    orgs = {r.id: r for r in store.read_stored(spark, "organizations", os.path.join(out, "organizations")).collect()}
    assert orgs[3].default_currency is None and orgs[1].name == ' Sashu, "Mobile" Ltd '


def test_roundtrip(spark):
    book = book_from(spark, awkward_tables())
    rows = {r.table_name: (r.rows, r.same_rows) for r in
            store.table_roundtrip(book, tempfile.mkdtemp(prefix="rt-")).collect()}
    assert all(same for _, same in rows.values()) and rows["accounts"][0] == 5


def test_csv_ingest_keeps_text_byte_for_byte(spark):
    book = book_from(spark, awkward_tables())
    rows = {r.table_name: r for r in delimited.csv_ingest(book, tempfile.mkdtemp(prefix="csv-")).collect()}
    for r in rows.values():
        assert r.rows_quarantined == 0 and r.same_rows and r.rows_read == r.rows_loaded


def test_csv_quarantines_unreadable_rows(spark):
    raw = spark.createDataFrame([("1", "KES", "2022-01-01 00:00:00.000000", "cash", "10"),
                                 ("x2", "KES", "2022-01-01 00:00:00.000000", "cash", "10"),
                                 ("3", "KES", "not a time", "cash", " "),
                                 ("4", " ", "", "cash", "12")],
                                "id string, currency string, effective_when string, type string, amount string")
    from loanlens.schemas import RECEIPTS
    typed, bad = delimited.cast_with_quarantine(raw, RECEIPTS)
    assert sorted(r.id for r in typed.collect()) == [1, 4]
    assert sorted(r.id for r in bad.collect()) == ["3", "x2"]
    assert [r.currency for r in typed.where("id = 4").collect()] == [None]


def test_dedup_and_merge_again(spark):
    rows = tables()
    rows["accounts"].append(rows["accounts"][0])
    changed = list(rows["accounts"][1])
    changed[8] = 3
    rows["accounts"].append(tuple(changed))
    rows["payments"].append((None, "confirmed", 1, 1, "PAYMENT", False, False))
    book = book_from(spark, rows)
    out = tempfile.mkdtemp(prefix="dedup-")
    first = {r.table_name: tuple(r)[1:] for r in dedup.dedup_loan_book(book, out).collect()}
    again = {r.table_name: tuple(r)[1:] for r in dedup.dedup_loan_book(book, out).collect()}
    assert first == again
    assert first["accounts"] == (6, 3, 1, 2)
    assert first["payments"] == (13, 12, 0, 1)


def test_an_id_that_becomes_conflicting_leaves_the_keyed_table(spark, tmp_path):
    rows = tables()
    dedup.dedup_loan_book(book_from(spark, rows), str(tmp_path)).collect()
    changed = (*rows["accounts"][0][:8], 3, *rows["accounts"][0][9:])
    dedup.dedup_loan_book(book_from(spark, rows | {"accounts": rows["accounts"] + [changed]}), str(tmp_path)).collect()
    ids = lambda kind: sorted(r.id for r in spark.read.parquet(str(tmp_path / kind / "accounts")).collect())
    assert (ids("keyed"), ids("quarantine")) == ([2, 3, 4], [1, 1])


def test_only_rows_of_repeated_ids_are_compared_whole(spark, tmp_path):
    rows = tables()
    first, changed = rows["accounts"][0], (*rows["accounts"][0][:8], 3, *rows["accounts"][0][9:])
    nameless = (first[0], None, *first[2:])
    rows["accounts"] += [changed, changed, rows["accounts"][1], nameless, nameless]
    book = book_from(spark, rows)
    single, others, conflicting = dedup.split_repeats(book.accounts)
    assert "hashpartitioning" not in single._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.id for r in single.collect()) == [3, 4] and [r.id for r in conflicting.collect()] == [1]
    assert sorted((r.id or 0, r.copies) for r in others.collect()) == [(0, 2), (1, 1), (1, 2), (2, 2)]
    counts = {r.table_name: tuple(r)[1:] for r in dedup.dedup_loan_book(book, str(tmp_path)).collect()}
    assert counts["accounts"] == (9, 3, 1, 5)
    assert spark.read.parquet(str(tmp_path / "quarantine" / "accounts")).count() == 5


def test_text_exports_are_stored_compressed(spark, tmp_path):
    table = book_from(spark, tables()).receipts.crossJoin(spark.range(1000)).drop("id").withColumn("id", F.lit(1).cast("bigint")).select(RECEIPTS.names)
    delimited.write_text_export(table, str(tmp_path / "text"))
    files = [f for f in (tmp_path / "text").iterdir() if f.name.startswith("part-")]
    text = sum(len(gzip.decompress(f.read_bytes())) for f in files)
    assert sum(f.stat().st_size for f in files) * 4 < text
    assert delimited.read_text_export(spark, "receipts", str(tmp_path / "text")).count() == table.count()
