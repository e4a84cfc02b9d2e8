"""An account that is stored twice counts as two loans, each with the account's money once."""

import datetime as dt

from golden import book_from, tables
from loanlens.operators import kpis
from loanlens.plans import reports

AS_OF = dt.date(2023, 8, 31)
# Account 2: a loan of 4,650 over 180 days from 2022-08-01, with 4,700 paid by 2022-10-01.
PRICE, PAID = 4650, 4700


def twice(spark):
    rows = tables()
    second = next(x for x in rows["accounts"] if x[1] == 2)
    return book_from(spark, rows | {"accounts": [second, second]})


def test_overall_collection_rate(spark):
    months = {r.month: r for r in kpis.overall_collection_rate(twice(spark), AS_OF).collect()}
    assert len(months) == 13  # August 2022 to August 2023, also those without any change
    first, last = months[dt.date(2022, 8, 1)], months[dt.date(2023, 8, 1)]
    assert (first.paid_to_date, float(first.due_to_date)) == (2 * 1600, 2 * PRICE * 30 / 180)
    assert (last.paid_to_date, float(last.due_to_date), last.ocr) == (2 * PAID, 2 * PRICE, PAID / PRICE)


def test_merchant_and_product_health(spark):
    book = twice(spark)
    for health in (reports.merchant_health, reports.product_health):
        assert [(r.loans, r.sales, r.ocr) for r in health(book, AS_OF).collect()] == [(2, 2 * PRICE, PAID / PRICE)]
