"""Shares of loans unlocked by age, with loans that are still running."""

import datetime as dt

from golden import D, book_from, tables
from loanlens.operators import lifecycle

START = D(2023, 1, 1)


def test_running_loans_count_until_their_present_age(spark):
    # Four loans of 100 over 90 days: paid off after 10 and 30 days, running for 20, paid off after as_of.
    loan = lambda registered: (1, 20, registered, 90, START, 10, 100, 7)
    loans = {1: loan(START), 2: loan(START), 3: loan(D(2023, 1, 20)), 4: loan(START), 5: loan(D(2023, 3, 1))}
    payments = {1: (1, "KES", D(2023, 1, 11), 101, False), 2: (2, "KES", D(2023, 1, 31), 101, False),
                3: (3, "KES", D(2023, 1, 21), 100, False), 4: (4, "KES", D(2023, 2, 20), 500, False)}
    rows = lifecycle.unlock_survival(book_from(spark, tables(loans, payments)), dt.date(2023, 2, 9)).orderBy("age_days").collect()
    assert [(r.term_days, r.age_days, r.at_risk, r.unlocked) for r in rows] == [(90, 10, 4, 1), (90, 30, 2, 1)]
    assert [round(r.unlocked_share, 12) for r in rows] == [0.25, 0.625]


def test_a_payment_before_registration_unlocks_at_age_zero(spark):
    loans = {1: (1, 20, D(2023, 1, 5), 90, START, 10, 100, 7)}
    rows = lifecycle.unlock_survival(book_from(spark, tables(loans, {1: (1, "KES", START, 101, True)}))).collect()
    assert [tuple(r) for r in rows] == [(90, 0, 1, 1, 1.0)]
