"""Reusable ``Column`` expressions of the loan book.

Everything here is built from ``pyspark.sql.functions`` so it runs inside whole-stage
codegen; nothing evaluates in Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.policy import DEFAULT_POLICY, Policy

# The key that introduces the day count in a duration text such as {"days": 180}.
DAYS_KEY = '"days":'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_days(text: Column | str) -> Column:
    """Days in a duration text: the digits right after the first ``"days":`` and any
    spaces, as an int. ``{"days" : 30}``, ``{"weeks": 4}``, ``{"days": -5}``, blank
    text and null all give null."""
    tail = F.try_element_at(F.split(_col(text), DAYS_KEY, 2), F.lit(2))
    digits = F.regexp_extract(tail, r"^ *([0-9]+)", 1)
    return F.nullif(digits, F.lit("")).try_cast("int")


def base_amount(amount: Column | str, currency: Column | str, when: Column | str,
                policy: Policy = DEFAULT_POLICY) -> Column:
    """Amount in base currency: the policy's (currency, year) rates multiply the
    amount; every other currency, year or a null date keeps the amount unchanged.
    Currency codes are compared exactly as stored ('usd' is not 'USD')."""
    amount, currency, year = _col(amount), _col(currency), F.year(_col(when))
    out = None
    for code, yr, rate in policy.usd_rates:
        cond = (currency == F.lit(code)) & (year == F.lit(yr))
        out = F.when(cond, amount * F.lit(rate)) if out is None else out.when(cond, amount * F.lit(rate))
    return amount if out is None else out.otherwise(amount)


def valid_amount(amount: Column | str) -> Column:
    """A usable receipt amount: non-negative, which drops the -99999999 sentinel and
    nulls."""
    return _col(amount) >= F.lit(0)


def year_range(when: Column | str, years: tuple[int, ...]) -> Column:
    """``year(when) in years`` written as timestamp ranges, so Parquet row-group
    statistics can skip whole blocks. Null timestamps fail."""
    when = _col(when)
    conds = None
    for lo, hi in _year_spans(years):
        start, end = (F.lit(f"{year}-01-01").cast("timestamp_ntz") for year in (lo, hi + 1))
        c = (when >= start) & (when < end)
        conds = c if conds is None else (conds | c)
    return conds if conds is not None else F.lit(False)


def _year_spans(years: tuple[int, ...]) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for y in sorted(set(years)):
        if spans and spans[-1][1] == y - 1:
            spans[-1] = (spans[-1][0], y)
        else:
            spans.append((y, y))
    return spans


def in_fiscal_years(when: Column | str, policy: Policy = DEFAULT_POLICY) -> Column:
    """True when the timestamp falls in one of the policy's fiscal years."""
    return year_range(when, policy.fiscal_years)


def in_year(when: Column | str, year: int) -> Column:
    """True when the timestamp falls in the given calendar year (null fails)."""
    return year_range(when, (year,))


def month_name(when: Column | str) -> Column:
    """English month name right-padded with spaces to nine characters ('May      '),
    the fixed-width label the monthly reports use."""
    return F.rpad(F.date_format(_col(when), "MMMM"), 9, " ")


def month_start(when: Column | str) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(_col(when)), "month")


def days_in_month(when: Column | str) -> Column:
    """Number of days (28 to 31) in the calendar month of a date or timestamp."""
    return F.dayofmonth(F.last_day(F.to_date(_col(when))))


def blank_to_null(text: Column | str) -> Column:
    """Null for text that is empty after trimming spaces; other text unchanged."""
    text = _col(text)
    return F.when(F.trim(text) == F.lit(""), F.lit(None).cast("string")).otherwise(text)


def lit_date(value: dt.date) -> Column:
    return F.lit(value).cast("date")


# The same rules as SQL text for DuckDB, used by the SQL statements that state what
# several jobs return (see the *_SQL constants beside each job).
def days_sql(col: str) -> str:
    """DuckDB expression for :func:`duration_days`."""
    return (f"(CASE WHEN strpos({col}, '\"days\":') > 0 THEN TRY_CAST(NULLIF(regexp_extract("
            f"substr({col}, strpos({col}, '\"days\":') + 7), '^ *([0-9]+)', 1), '') AS INTEGER) END)")


def base_sql(amount: str, currency: str, when: str) -> str:
    """DuckDB expression for :func:`base_amount` with the default rates."""
    return (f"(CASE WHEN {currency} = 'USD' AND year({when}) = 2022 THEN {amount} * 100 "
            f"WHEN {currency} = 'USD' AND year({when}) = 2023 THEN {amount} * 110 ELSE {amount} END)")


def month_name_sql(when: str) -> str:
    """DuckDB expression for :func:`month_name`."""
    return f"rpad(strftime({when}, '%B'), 9, ' ')"
