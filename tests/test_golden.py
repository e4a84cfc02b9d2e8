"""Exact results on the four-loan book."""

import datetime as dt
from decimal import Decimal

import pytest

from golden import golden_book
from loanlens.operators import cashflow, kpis, lifecycle, portfolio, terms

d = dt.date
AS_OF = d(2023, 3, 31)


@pytest.fixture(scope="module")
def book(spark):
    return golden_book(spark)


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_loan_terms(book):
    assert {r.billing_id: r.principal_rem_balance for r in terms.principal_balance(book).collect()} == {
        1: 18000, 2: 3650, 3: 10002, 4: 27500}
    assert {r.billing_id: r.interest_on_downpayment for r in terms.down_payment_interest(book).collect()} == {
        1: Decimal("74.0"), 2: Decimal("3.5"), 3: Decimal("19.2"), 4: Decimal("26.4")}
    # 3653: the fixed rate puts loan 2's interest just under 3.5 before rounding.
    assert {r.billing_id: r.amount_due for r in terms.amount_due(book).collect()} == {
        1: 18074, 2: 3653, 3: 10021, 4: 27526}
    # 200 days give 6 whole installments, not 7.
    assert {r.account_id: r.num_installments for r in terms.installment_count(book).collect()} == {
        1: 6, 2: 6, 3: 2, 4: 12}
    # 10021 / 2 = 5010.5 rounds to even.
    assert {r.account_id: r.first_installment_amount for r in terms.first_installment_amount(book).collect()} == {
        1: 3012, 2: 609, 3: 5010, 4: 2294}
    assert {r.billing_id: r.first_payment_date for r in terms.first_payment_date(book).collect()} == {
        1: d(2022, 7, 15), 2: d(2022, 8, 30), 3: d(2023, 3, 3), 4: d(2022, 9, 19)}
    assert {r.account_id: r.loan_duration_month for r in terms.loan_duration(book).collect()} == {
        1: Decimal("6.7"), 2: Decimal("5.8"), 3: Decimal("2.1"), 4: Decimal("11.8")}


def test_installment_schedule_sums_to_amount_due(book):
    rows = terms.installment_schedule(book).collect()
    due = {1: 18074, 2: 3653, 3: 10021, 4: 27526}
    for a, total in due.items():
        mine = sorted((r.installment, r.due_date, r.amount) for r in rows if r.account_id == a)
        assert sum(x[2] for x in mine) == total
        assert [x[0] for x in mine] == list(range(1, len(mine) + 1))
    first = {r.account_id: r.due_date for r in rows if r.installment == 1}
    assert first == {1: d(2022, 7, 15), 2: d(2022, 8, 8), 3: d(2023, 2, 15), 4: d(2022, 8, 27)}


def test_collections(book):
    assert {r.account_id: r.collected_payment for r in cashflow.account_collections(book).collect()} == {
        1: 8100, 2: 5100, 3: 3000, 4: 2500}
    rows = cashflow.monthly_collections(book).collect()
    assert [(r.collection_year, r.collection_month, r.monthly_collection) for r in rows] == [
        (2022, "June     ", 2000), (2022, "July     ", 3000), (2022, "August   ", 6100),
        (2022, "September", 1000), (2022, "October  ", 2100), (2023, "January  ", 1100), (2023, "March    ", 3000)]
    assert [tuple(r) for r in cashflow.monthly_disbursements(book).collect()] == [
        ("June     ", 2022, 20000), ("July     ", 2022, 4650), ("August   ", 2022, 30000),
        ("February ", 2023, 13002)]
    assert [tuple(r) for r in cashflow.monthly_cash_flow(book).collect()] == [
        ("June     ", 2022, 20000, 2000), ("July     ", 2022, 4650, 3000), ("August   ", 2022, 30000, 6100),
        ("February ", 2023, 13002, None)]
    assert tuple(cashflow.portfolio_totals(book).collect()[0]) == (18700, 67652)


def test_upfront_matched_collection_rate(book):
    rows = [tuple(r) for r in kpis.upfront_matched_collection_rate(book).collect()]
    assert rows == [(2022, "June     ", 1.0), (2022, "July     ", 5.0), (2022, "August   ", 2.0),
                    (None, None, None)]


def test_payment_timeliness(book):
    rows = kpis.payment_timeliness(book).collect()
    # payment ids are not output; identify rows by (account, status) multiplicities
    got = sorted((r.account_id, r.first_payment_status) for r in rows)
    assert got == sorted([(1, "On time"), (2, "On time"), (2, "On time"),
                          (1, "Late"), (1, "Late"), (2, "Late"), (2, "Late")])
    share = {r.status: (r.payments, r.share) for r in kpis.timeliness_share(book).collect()}
    assert share["On time"][0] == 3 and share["Late"][0] == 4
    assert abs(share["On time"][1] + share["Late"][1] - 1) < 1e-12


def test_overall_collection_rate(book):
    rows = by_key(kpis.overall_collection_rate(book, AS_OF), "month")
    expect = {d(2022, 6, 1): (2000, Decimal("1500.00"), 1.333333), d(2022, 7, 1): (5000, Decimal("4600.00"), 1.086957),
              d(2022, 8, 1): (11100, Decimal("9379.10"), 1.183482),
              d(2023, 3, 1): (18300, Decimal("55547.36"), 0.329449)}
    for m, (paid, due, ocr) in expect.items():
        assert rows[m].paid_to_date == paid and rows[m].due_to_date == due
        assert abs(rows[m].ocr - ocr) < 1e-6
    assert sorted(rows) == [d(2022, m, 1) for m in range(6, 13)] + [d(2023, m, 1) for m in (1, 2, 3)]


def test_first_payment_on_time(book):
    rows = {r.account_id: (r.due_date, r.fpot) for r in kpis.first_payment_on_time(book, AS_OF).collect()}
    assert rows == {1: (d(2022, 7, 15), True), 2: (d(2022, 8, 8), False), 3: (d(2023, 2, 15), False),
                    4: (d(2022, 8, 27), False)}
    later = {r.account_id: r.fpot for r in kpis.first_payment_on_time(book, d(2022, 8, 1)).collect()}
    assert later[2] is None and later[1] is True


def test_account_lifecycle(book):
    rows = {r.account_id: (r.lifetime_paid, r.unlocked_on) for r in lifecycle.account_lifecycle(book).collect()}
    assert rows == {1: (8100, None), 2: (4700, d(2022, 10, 1)), 3: (3000, None), 4: (2500, None)}


def test_merchants_and_products(book):
    assert {r.merchant_id: r.merchant_loan for r in portfolio.merchant_loans(book).collect()} == {1: 24650, 2: 43002}
    assert [tuple(r) for r in portfolio.top_merchants_by_accounts(book).collect()] == [(2, 1), (2, 2)]
    gp = {r.product_group: (r.product_id, r.sales) for r in portfolio.group_performance(book).collect()}
    assert gp == {20: (2, 50000), 21: (1, 4650), 22: (1, 13002)}
    pp = [tuple(r) for r in portfolio.product_performance(book).collect()]
    assert pp == [(10, 3, 54650), (11, 1, 13002)]
    conc = portfolio.merchant_concentration(book).collect()[0]
    assert conc.merchants == 2 and conc.top_share == 1.0
