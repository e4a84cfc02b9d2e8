"""Streaming jobs on a landing folder filled in two waves, with a restart between
them: the final tables equal the batch results."""

import datetime as dt
import os
import tempfile

from golden import book_from, tables
from loanlens import schemas
from loanlens.operators import cashflow, kpis
from loanlens.streaming import jobs as stream


def land(spark, rows, table, folder, start, stop):
    for i in range(start, stop):
        spark.createDataFrame([rows[i]], schemas.SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def test_streams_survive_a_restart(spark):
    rows = tables()
    rows["payments"].append(rows["payments"][4])  # a repeated delivery
    book = book_from(spark, rows)
    base = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(base, "landing")
    pays = rows["payments"]
    runs = {
        "monthly": lambda: stream.stream_monthly_collections(
            spark, src, book, os.path.join(base, "m"), os.path.join(base, "m_ck"), max_files_per_trigger=2),
        "timeliness": lambda: stream.stream_payment_timeliness(
            spark, src, book, os.path.join(base, "t"), os.path.join(base, "t_ck"), max_files_per_trigger=3),
        "distinct": lambda: stream.stream_distinct_payments(
            spark, src, os.path.join(base, "d"), os.path.join(base, "d_ck")),
    }
    land(spark, pays, "payments", src, 0, 6)
    for run in runs.values():
        run()
    land(spark, pays, "payments", src, 6, len(pays))
    final = {k: run() for k, run in runs.items()}
    assert sorted(map(tuple, final["monthly"].collect())) == sorted(map(tuple, cashflow.monthly_collections(book).collect()))
    assert sorted(map(tuple, final["timeliness"].collect())) == sorted(map(tuple, kpis.payment_timeliness(book).collect()))
    assert sorted(map(tuple, final["distinct"].collect())) == sorted(set(map(tuple, book.payments.collect())))


def test_late_receipts_do_not_depend_on_batches(spark):
    at = lambda day, hour=12: dt.datetime(2023, 6, day, hour)
    log = [(1, at(1), at(1)), (2, at(2), at(1)), (3, at(2), dt.datetime(2023, 12, 1)), (4, at(6), at(6)), (5, None, at(1)), (6, at(9), at(1))]
    results = []
    for files in ([log], [[x] for x in log], [log[3:], log[:3]]):
        base = tempfile.mkdtemp(prefix="late-")
        source = os.path.join(base, "landing")
        for rows in files:
            spark.createDataFrame([(n, received, n, "KES", effective, "cash", 10**n) for n, received, effective in rows],
                                  schemas.RECEIPT_DELIVERIES).coalesce(1).write.mode("append").parquet(source)
            found = stream.late_receipts_watermark(spark, source, os.path.join(base, "out"), os.path.join(base, "checkpoint"))
        results.append({(r.day.month, r.day.day, r.status): (r.collected, r.payments) for r in found.collect()})
    assert results[0] == {(6, 1, "closed"): (110, 2), (6, 1, "late"): (1100000, 2), (6, 6, "open"): (10000, 1), (12, 1, "open"): (1000, 1)}
    assert results[1] == results[0] and results[2] == results[0]
