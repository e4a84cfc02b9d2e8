"""Column expressions shared by the loan-book jobs (all JVM-side built-ins)."""

from loanlens.functions.expressions import (
    base_amount,
    blank_to_null,
    days_in_month,
    duration_days,
    in_fiscal_years,
    month_name,
    month_start,
    valid_amount,
)

__all__ = [
    "base_amount",
    "blank_to_null",
    "days_in_month",
    "duration_days",
    "in_fiscal_years",
    "month_name",
    "month_start",
    "valid_amount",
]
