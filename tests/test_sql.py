"""Each job against the DuckDB statement written beside it, on sf0.01 and on the
book with nulls, repeated rows and repeated keys."""

import os
import tempfile

import pytest

import oracle
from folders import data_dir, sf_dir
from loanlens.book import LoanBook
from loanlens.operators import arrears, audit, cashflow, kpis, lifecycle, matching, portfolio, terms
from loanlens.plans import reports


def _odd() -> str:
    p = sf_dir("odd")
    return p if os.path.isdir(p) else os.path.join(os.path.dirname(data_dir().rstrip("/")), "odd")


def _pairs():
    out = {}
    for m in (audit, cashflow, portfolio, terms, kpis, lifecycle, matching):
        for name in dir(m):
            if name.endswith("_SQL") and hasattr(m, name[:-4].lower()):
                out[name[:-4].lower()] = (getattr(m, name[:-4].lower()), getattr(m, name))
    out["merchant_arrears"] = (arrears.merchant_arrears, arrears.MERCHANT_ARREARS_SQL)
    out["installment_schedule"] = (terms.installment_schedule, terms.INSTALLMENT_SCHEDULE_SQL)
    out["timeliness_share"] = (kpis.timeliness_share, kpis.TIMELINESS_SHARE_SQL)
    out["loan_terms_table"] = (terms.loan_terms_table_frame, reports.LOAN_TERMS_TABLE_SQL)
    out["portfolio_reconciliation"] = (reports.portfolio_reconciliation, reports.PORTFOLIO_RECONCILIATION_SQL)
    out["monthly_dashboard"] = (reports.monthly_dashboard_frame, reports.MONTHLY_DASHBOARD_SQL)
    out["monthly_trend"] = (reports.monthly_trend, reports.MONTHLY_TREND_SQL)
    out["merchant_health"] = (reports.merchant_health, reports.MERCHANT_HEALTH_SQL)
    out["product_health"] = (reports.product_health, reports.PRODUCT_HEALTH_SQL)
    out["loan_fact_table"] = (reports.loan_fact_frame, reports.LOAN_FACT_TABLE_SQL)
    out["data_quality_audit"] = (lambda b: reports.data_quality_audit(b, tempfile.mkdtemp(prefix="dq-")),
                                 reports.DATA_QUALITY_AUDIT_SQL)
    return out


PAIRS = _pairs()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return sf_dir("sf0.01") if request.param == "sf0.01" else _odd()


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, folder, name):
    fn, sql = PAIRS[name]
    oracle.assert_same(fn(LoanBook.from_parquet(spark, folder)), oracle.duck(folder), sql)
