"""Business constants of the loan book, gathered in one frozen object.

Jobs take a ``Policy`` argument so that a different currency table, fiscal window or
interest rule is a parameter change, not a code change.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class Policy:
    # Conversion of foreign receipts into the base currency (KES): currency code,
    # calendar year, multiplier. Codes are compared exactly as stored; any other
    # currency or year keeps its amount unchanged.
    usd_rates: tuple[tuple[str, int, int], ...] = (("USD", 2022, 100), ("USD", 2023, 110))
    # Calendar years whose receipts count as correctly dated collections.
    fiscal_years: tuple[int, ...] = (2022, 2023)
    # Daily interest on the principal during the down-payment period: 5% a year over
    # 365 days, as the fixed decimal 0.00013698630136986301 (not the exact fraction).
    daily_interest: Decimal = Decimal("0.00013698630136986301")
    # Length of one installment in days.
    installment_days: int = 30
    # The first installment falls due this many days after the sale.
    first_payment_after_days: int = 30
    # The sentinel the loan system writes for a broken receipt amount.
    amount_sentinel: int = -99999999
    # Reporting date used by the dated KPIs when none is given.
    as_of: dt.date = field(default=dt.date(2023, 8, 31))


DEFAULT_POLICY = Policy()
