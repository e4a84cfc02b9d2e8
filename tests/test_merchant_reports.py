"""The portfolio cube, merchant statements and the price effect against direct computations."""

import datetime as dt
import os

import numpy as np

import oracle
from folders import sf_dir
from golden import D, book_from, golden_book, tables
from loanlens.book import LoanBook
from loanlens.operators import cashflow, cube, kpis
from loanlens.plans import statements

AS_OF = dt.date(2023, 8, 31)


def test_cube_matches_sql(spark):
    for name in ("sf0.01", "odd"):
        rows = {tuple(r)[:6]: (r.sales, r.active_accounts) for r in cube.portfolio_cube(LoanBook.from_parquet(spark, sf_dir(name))).collect()}
        exact = {r[:6]: r[6:] for r in oracle.duck(sf_dir(name)).execute(cube.PORTFOLIO_CUBE_SQL).fetchall()}
        assert rows.keys() == exact.keys()
        for key, (sales, accounts) in exact.items():
            assert rows[key][0] == sales and abs(rows[key][1] - accounts) <= 0.05 * accounts


def test_an_account_counts_once_in_a_subtotal(spark):
    rows = {tuple(r)[:6]: (r.sales, r.active_accounts) for r in cube.portfolio_cube(golden_book(spark)).collect()}
    assert rows[False, False, False, None, None, None] == (67652, 4)
    assert rows[True, False, False, 1, None, None] == (24650, 2)
    assert rows[True, True, True, 1, 10, dt.date(2022, 8, 1)] == (None, 2)  # payments, but no sale in August
    assert cube.portfolio_cube(book_from(spark, {})).count() == 0


def test_statements_carry_balances_forward(spark, tmp_path):
    book = golden_book(spark)
    statements.merchant_statements(book, str(tmp_path), AS_OF)
    rows = statements.merchant_statements(book, str(tmp_path), AS_OF).orderBy("merchant_id", "month").collect()  # a rerun replaces them
    first = [r for r in rows if r.merchant_id == 1]
    assert [r.month for r in first] == [dt.date(2022 + m // 12, m % 12 + 1, 1) for m in range(5, 20)]
    assert [(r.opening, r.sold, r.collected, r.closing) for r in first[:4]] == [
        (0, 20000, 2000, 18000), (18000, 4650, 3000, 19650), (19650, 0, 3600, 16050), (16050, 0, 1000, 15050)]
    alone = spark.read.parquet(str(tmp_path / "as_of=2023-08-31" / "merchant=2"))
    assert alone.count() == len(rows) - len(first) and {r.merchant_name for r in alone.collect()} == {"merchant 2"}


def test_statements_add_up_to_the_monthly_reports(spark, tmp_path):
    book = LoanBook.from_parquet(spark, sf_dir("sf0.01"))
    rows = statements.statement_rows(book, AS_OF).groupBy("month").sum("sold", "collected").collect()
    sold, collected = ({r.month: r[i] for r in rows if r[i]} for i in (1, 2))
    assert sold == {r.month: r.disbursed for r in cashflow.disbursements_by_month(book).where("month IS NOT NULL").collect()}
    assert collected == {r.month: r.collected for r in cashflow.collections_by_month(book).collect() if r.month <= AS_OF}
    for name in ("sf0.01", "odd"):
        book = LoanBook.from_parquet(spark, sf_dir(name))
        oracle.assert_same(statements.merchant_statements(book, os.path.join(tmp_path, name)), oracle.duck(sf_dir(name)), statements.MERCHANT_STATEMENTS_SQL)


def test_price_effect_equals_a_regression_with_a_constant_for_each_group(spark):
    pick = np.random.default_rng(5)
    loans, payments = {}, {}
    for i in range(1, 81):
        price = int(pick.integers(5, 40)) * 1000
        loans[i] = (1 + i % 3, 20, D(2023, 1 + i % 2, 5), 100, D(2023, 1, 1), 10, price, 10)
        if pick.random() > price / 50000:
            payments[i] = (i, "KES", D(2023, 1 + i % 2, 9), price, False)
    found = kpis.price_effect_on_first_payment(book_from(spark, tables(loans, payments)), AS_OF).first()
    x = np.array([x[6] / 1000 for x in loans.values()])
    y = np.array([float(i in payments) for i in loans])
    group = np.array([3 * (i % 2) + i % 3 for i in loans])
    design = np.column_stack([x, *(group == g for g in range(6))]).astype(float)
    factors, (rest,), *_ = np.linalg.lstsq(design, y, rcond=None)
    error = np.sqrt(rest / (80 - 7) * np.linalg.inv(design.T @ design)[0, 0])
    assert (found.loans, found.groups) == (80, 6)
    assert np.allclose([found.effect, found.std_error], [factors[0], error])


def test_no_price_effect_without_loans_to_compare(spark):
    assert tuple(kpis.price_effect_on_first_payment(book_from(spark, {}), AS_OF).first()) == (0, 0, None, None)
    assert tuple(kpis.price_effect_on_first_payment(golden_book(spark), AS_OF).first())[2:] == (None, None)
