"""Plan shape on the Parquet tables: filters and column pruning reach the scans, no
job evaluates Python per row or builds a cartesian product."""

import contextlib
import io

import pytest

from folders import sf_dir
from loanlens.book import LoanBook
from loanlens.operators import audit, cashflow, kpis, lifecycle, portfolio, sketches, terms
from loanlens.plans import reports


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def book(spark):
    return LoanBook.from_parquet(spark, sf_dir("sf0.001"))


def test_receipt_filters_reach_the_scan(book):
    p = plan(cashflow.monthly_collections(book))
    scan = p[p.index("receipts.parquet"):]
    scan = scan[:scan.index("ReadSchema")]
    for pushed in ("GreaterThanOrEqual(amount,0)", "GreaterThanOrEqual(effective_when,2022-01-01T00:00)",
                   "LessThan(effective_when,2024-01-01T00:00)"):
        assert pushed in scan


def test_scans_read_only_needed_columns(book):
    p = plan(audit.misdated_count(book))
    assert "ReadSchema: struct<id:bigint,effective_when:timestamp_ntz>" in p
    p = plan(portfolio.merchant_loans(book))
    assert "ReadSchema: struct<billing_id:bigint,organization_id:bigint>" in p


JOBS = {
    "monthly_cash_flow": cashflow.monthly_cash_flow,
    "account_collections": cashflow.account_collections,
    "payment_timeliness": kpis.payment_timeliness,
    "upfront_matched_collection_rate": kpis.upfront_matched_collection_rate,
    "overall_collection_rate": kpis.overall_collection_rate,
    "first_payment_on_time": kpis.first_payment_on_time,
    "account_lifecycle": lifecycle.account_lifecycle,
    "vintage_collection_curve": lifecycle.vintage_collection_curve,
    "installment_schedule": terms.installment_schedule,
    "top_accounts_per_merchant": portfolio.top_accounts_per_merchant,
    "payment_amount_quantiles": sketches.payment_amount_quantiles,
    "merchant_health": reports.merchant_health,
    "loan_fact_frame": reports.loan_fact_frame,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_rows_and_no_cartesian_product(book, name):
    p = plan(JOBS[name](book))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p, (name, bad)
