"""Unlinked receipts against loans without a down payment."""

from golden import D, LOANS, PAYMENTS, book_from, tables
from loanlens.operators import matching


def matches(spark, receipts, loans=LOANS, paid=()):
    """The matches of ``receipts`` (id: day, amount), with only the payments in ``paid``."""
    rows = tables(loans, {p: PAYMENTS[p] for p in paid})
    rows["receipts"] = rows["receipts"] + [(i, "KES", when, "cash", amount) for i, (when, amount) in receipts.items()]
    return {r.receipt_id: (r.fitting_loans, r.account_id) for r in matching.unlinked_receipt_matches(book_from(spark, rows)).collect()}


def test_a_receipt_fits_by_day_and_amount(spark):
    receipts = {50: (D(2022, 6, 15, 18), 2000), 51: (D(2022, 8, 1), 999), 52: (D(2022, 8, 2), 1000), 53: (D(1900, 1, 1), 2000), 54: (D(2022, 8, 1), -1)}
    assert matches(spark, receipts) == {50: (1, 1), 51: (0, None), 52: (0, None)}
    assert matches(spark, receipts, paid=(1,))[50] == (0, None)  # the account paid on that day


def test_doubtful_matches_are_left_open(spark):
    day = D(2022, 6, 15)
    assert matches(spark, {50: (day, 2000), 51: (day, 2000)}) == {50: (1, None), 51: (1, None)}
    twins = LOANS | {5: LOANS[1]}
    assert matches(spark, {50: (day, 2000)}, twins) == {50: (2, None)}


def test_an_account_with_two_loans_fits_two_receipts(spark):
    rows = tables(LOANS, {})
    first, second = rows["accounts"][0], rows["accounts"][1]
    rows["accounts"].append((*second[:1], first[1], *second[2:]))  # account 1 also holds the loan of account 2
    rows["accounts"].remove(second)
    rows["receipts"] = [(50, "KES", D(2022, 6, 15), "cash", 2000), (51, "KES", D(2022, 8, 1), "cash", 1000)]
    found = matching.unlinked_receipt_matches(book_from(spark, rows)).collect()
    assert {r.receipt_id: (r.fitting_loans, r.account_id) for r in found} == {50: (1, None), 51: (1, None)}
