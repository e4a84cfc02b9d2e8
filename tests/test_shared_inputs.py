"""Reports that store their shared inputs (loans, clean per-day collections) once
must return exactly what the same jobs return when every input is recomputed."""

from collections import Counter

import pytest

from loanlens.book import clean_payment_days, for_reports
from loanlens.operators import cashflow, kpis, lifecycle
from loanlens.plans import reports

JOBS = {
    "monthly_collections": cashflow.monthly_collections,
    "overall_collection_rate": kpis.overall_collection_rate,
    "first_payment_on_time": kpis.first_payment_on_time,
    "account_lifecycle": lifecycle.account_lifecycle,
    "account_balance_as_of": lifecycle.account_balance_as_of,
    "clean_payment_days": clean_payment_days,
    "installments_paid": lambda b: clean_payment_days(b, non_down_only=True),
    "loan_fact": reports.loan_fact_frame,
}


@pytest.fixture(scope="module")
def prepared(book_odd):
    return for_reports(book_odd)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_stored_inputs_change_no_row(book_odd, prepared, name):
    plain = Counter(tuple(r) for r in JOBS[name](book_odd).collect())
    stored = Counter(tuple(r) for r in JOBS[name](prepared).collect())
    assert plain == stored


def test_prepared_book_reads_stored_tables(prepared):
    assert prepared.loan_rows is not None and prepared.clean_days is not None
    again = for_reports(prepared)
    assert again.loan_rows is prepared.loan_rows and again.clean_days is prepared.clean_days
