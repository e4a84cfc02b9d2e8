"""Runnable jobs: each takes a SparkSession and the folder holding the seven loan-book
tables (``<folder>/<table>.parquet``) and returns the job's DataFrame. Parameters of the
analysis behind a job, such as ``as_of`` or ``k``, pass through by name:

    jobs.monthly_dashboard(spark, folder, as_of=datetime.date(2023, 3, 31))

Jobs that store tables write under the session's shared checkpoint folder
(``spark.checkpoint.dir``); see :mod:`loanlens.session`.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loanlens.book import LoanBook, read_table
from loanlens.operators import (
    arrears,
    audit,
    cashflow,
    cube,
    forecast,
    graph,
    history,
    kpis,
    levels,
    lifecycle,
    matching,
    names,
    portfolio,
    risk,
    settlement,
    sketches,
    terms,
)
from loanlens.plans import consistent, dedup, reports, statements
from loanlens.session import output_path
from loanlens.sources import delimited, store


def out_dir(spark: SparkSession, job: str, folder: str) -> str:
    """``<shared folder>/loanlens/<job>/<input tag>``: one stable place per input folder, so a
    rerun replaces its previous output and books never mix."""
    tag = os.path.basename(os.path.normpath(folder)) + "-" + hashlib.sha1(
        os.path.abspath(folder).encode()).hexdigest()[:8]
    return output_path(spark, job, tag)


def _job(analysis: Callable[..., DataFrame], stored_as: str | None = None) -> Callable[..., DataFrame]:
    """The job that runs ``analysis`` on the book in a folder. An analysis that stores tables
    also gets the output folder for ``stored_as``."""
    def job(spark: SparkSession, folder: str, **parameters) -> DataFrame:
        out = [out_dir(spark, stored_as, folder)] if stored_as else []
        return analysis(LoanBook.from_parquet(spark, folder), *out, **parameters)

    job.__doc__ = analysis.__doc__
    return job


def _log_job(analysis: Callable[..., DataFrame], log: str, stored_as: str) -> Callable[..., DataFrame]:
    """The same for an analysis of one of the logs kept beside the book."""
    def job(spark: SparkSession, folder: str, **parameters) -> DataFrame:
        return analysis(read_table(spark, folder, log), out_dir(spark, stored_as, folder), **parameters)

    job.__doc__ = analysis.__doc__
    return job


# plain scans of the seven tables, with their declared schemas
scan_accounts = _job(lambda book: book.accounts)
scan_billings = _job(lambda book: book.billings)
scan_payments = _job(lambda book: book.payments)
scan_receipts = _job(lambda book: book.receipts)
scan_organizations = _job(lambda book: book.organizations)
scan_pricing_groups = _job(lambda book: book.pricing_groups)
scan_products = _job(lambda book: book.products)

# receipt audits
negative_receipts = _job(audit.negative_receipts)
receipt_currencies = _job(audit.receipt_currencies)
registration_years = _job(audit.registration_years)
fiscal_years = _job(audit.fiscal_years)
misdated_receipts = _job(audit.misdated_receipts)
misdated_currencies = _job(audit.misdated_currencies)
misdated_total = _job(audit.misdated_total)
misdated_count = _job(audit.misdated_count)

# data quality
duplicate_keys = _job(audit.duplicate_keys)
missing_values = _job(audit.missing_values)
orphan_keys = _job(audit.orphan_keys)
invalid_values = _job(audit.invalid_values)
conflicting_duplicates = _job(audit.conflicting_duplicates)
shared_receipts = _job(audit.shared_receipts)
unlinked_receipts = _job(audit.unlinked_receipts)
down_payment_reconciliation = _job(audit.down_payment_reconciliation)
unlinked_receipt_matches = _job(matching.unlinked_receipt_matches)

# merchants and products
account_loans = _job(portfolio.account_loans)
top_merchants_by_accounts = _job(portfolio.top_merchants_by_accounts)
merchant_loans = _job(portfolio.merchant_loans)
top_merchants_by_loans = _job(portfolio.top_merchants_by_loans)
group_performance = _job(portfolio.group_performance)
product_performance = _job(portfolio.product_performance)
price_profile = _job(portfolio.price_profile)
merchant_name_matches = _job(names.merchant_name_matches)
sales_change_points = _job(levels.sales_change_points)
portfolio_cube = _job(cube.portfolio_cube)
merchant_concentration = _job(portfolio.merchant_concentration)
merchant_monthly_ranking = _job(portfolio.merchant_monthly_ranking)
top_accounts_per_merchant = _job(portfolio.top_accounts_per_merchant)

# cash flow
account_collections = _job(cashflow.account_collections)
portfolio_totals = _job(cashflow.portfolio_totals)
monthly_collections = _job(cashflow.monthly_collections)
monthly_disbursements = _job(cashflow.monthly_disbursements)
monthly_cash_flow = _job(cashflow.monthly_cash_flow)
merchant_monthly_collections = _job(cashflow.merchant_monthly_collections)
receipt_currency_months = _job(cashflow.receipt_currency_months)

# loan terms
principal_balance = _job(terms.principal_balance)
down_payment_interest = _job(terms.down_payment_interest)
amount_due = _job(terms.amount_due)
installment_count = _job(terms.installment_count)
first_installment_amount = _job(terms.first_installment_amount)
first_payment_date = _job(terms.first_payment_date)
loan_duration = _job(terms.loan_duration)
installment_schedule = _job(terms.installment_schedule)

# jobs that store tables
clean_payments = _job(reports.clean_payments_table, "clean_payments")
loan_terms_table = _job(reports.loan_terms_table, "loan_terms")
installment_schedule_table = _job(reports.installment_schedule_table, "installment_schedule")
cash_flow_report = _job(reports.cash_flow_report, "cash_flow")
monthly_dashboard = _job(reports.monthly_dashboard, "monthly_dashboard")
merchant_statements = _job(statements.merchant_statements, "merchant_statements")
loan_fact_table = _job(reports.loan_fact_table, "loan_facts")
data_quality_audit = _job(reports.data_quality_audit, "data_quality")
ingest_loan_book = _job(store.ingest_loan_book, "typed_book")
table_roundtrip = _job(store.table_roundtrip, "roundtrip")
csv_ingest = _job(delimited.csv_ingest, "text_book")
dedup_loan_book = _job(dedup.dedup_loan_book, "keyed_book")
consistent_loan_book = _job(consistent.consistent_loan_book, "consistent_book")

# KPIs and reports
payment_timeliness = _job(kpis.payment_timeliness)
timeliness_share = _job(kpis.timeliness_share)
upfront_matched_collection_rate = _job(kpis.upfront_matched_collection_rate)
overall_collection_rate = _job(kpis.overall_collection_rate)
first_payment_on_time = _job(kpis.first_payment_on_time)
price_effect_on_first_payment = _job(kpis.price_effect_on_first_payment)
account_lifecycle = _job(lifecycle.account_lifecycle)
days_to_unlock = _job(lifecycle.days_to_unlock)
unlock_survival = _job(lifecycle.unlock_survival)
account_history = _log_job(history.account_history, "account_changes", "account_history")
accounts_as_of = _log_job(history.stored_accounts_as_of, "account_changes", "accounts_as_of")
account_balance_as_of = _job(lifecycle.account_balance_as_of)
vintage_collection_curve = _job(lifecycle.vintage_collection_curve)
installment_settlement = _job(settlement.installment_settlement)
device_days = _job(settlement.device_days)
monthly_trend = _job(reports.monthly_trend)
merchant_health = _job(reports.merchant_health)
product_health = _job(reports.product_health)
portfolio_reconciliation = _job(reports.portfolio_reconciliation)

# distribution summaries, linked accounts and models
approx_active_accounts = _job(sketches.approx_active_accounts)
payment_amount_quantiles = _job(sketches.payment_amount_quantiles)
heavy_payer_accounts = _job(sketches.heavy_payer_accounts)
linked_account_clusters = _job(graph.linked_account_clusters)
first_payment_risk_model = _job(risk.first_payment_risk_model, "first_payment_risk")
collections_forecast = _job(forecast.collections_forecast)
arrears_roll_rates = _job(arrears.arrears_roll_rates)
dashboard_change = _job(reports.dashboard_change)
portfolio_at_risk = _job(arrears.portfolio_at_risk)
merchant_arrears = _job(arrears.merchant_arrears)


def text_folder_cash_flow(spark: SparkSession, folder: str, **months) -> DataFrame:
    """Load ``<folder>/<table>.csv`` into a stored book and report cash flow by month."""
    return delimited.text_folder_cash_flow(spark, folder, out_dir(spark, "text_folder", folder), **months)
