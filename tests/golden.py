"""A four-loan book built in the test process (made up for the tests), with results
worked out by hand from the definitions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from loanlens import schemas
from loanlens.book import LoanBook

D = dt.datetime

# account: merchant, group, registered, term days, billing created, upfront, unlock, down-payment days
LOANS = {
    1: (1, 20, D(2022, 6, 15), 200, D(2022, 6, 15), 2000, 20000, 30),
    2: (1, 21, D(2022, 8, 1), 180, D(2022, 7, 31), 1000, 4650, 7),
    3: (2, 22, D(2023, 2, 1), 60, D(2023, 2, 1), 3000, 13002, 14),
    4: (2, 20, D(2022, 8, 20), 365, D(2022, 8, 20), 2500, 30000, 7),
}
# payment (= receipt id): account, currency, effective, amount, down payment
PAYMENTS = {
    1: (1, "KES", D(2022, 6, 15), 2000, True),
    2: (1, "KES", D(2022, 7, 15), 3000, False),
    3: (1, "USD", D(2022, 8, 10), 20, False),
    4: (1, "USD", D(2023, 1, 5), 10, False),
    5: (2, "KES", D(2022, 8, 1), 1000, True),
    6: (2, "KES", D(2022, 8, 20), 600, False),
    7: (2, "KES", D(1900, 1, 1), 400, False),
    8: (2, "KES", D(2022, 9, 5), -99999999, False),
    9: (2, "KES", D(2022, 9, 10), 1000, False),
    10: (2, "KES", D(2022, 10, 1), 2100, False),
    11: (3, "KES", D(2023, 3, 1), 3000, True),
    12: (4, "KES", D(2022, 8, 20), 2500, True),
}
CREATED = D(2021, 1, 1)


def tables(loans=LOANS, payments=PAYMENTS) -> dict[str, list[tuple]]:
    return {
        "organizations": [(i, f"merchant {i}", False, CREATED, 100 + i, "KES", 1, "gold") for i in (1, 2, 3)],
        "products": [(i, CREATED, "smartphone", f"phone {i}") for i in (10, 11, 12)],
        "pricing_groups": [(g, None, False, CREATED, p, "KES", False, None) for g, p in ((20, 10), (21, 10), (22, 11))],
        "accounts": [(g, a, 1000 + a, None, 1, CREATED, reg, a, m, False, 0, f'{{"days": {term}}}')
                     for a, (m, g, reg, term, _, _, _, _) in loans.items()],
        "billings": [(a, created, False, up, 1, unlock, f'{{"days": {dp}}}')
                     for a, (_, _, _, _, created, up, unlock, dp) in loans.items()],
        "payments": [(p, "confirmed", p, a, "PAYMENT", down, False) for p, (a, _, _, _, down) in payments.items()],
        "receipts": [(p, cur, when, "cash", amt) for p, (_, cur, when, amt, _) in payments.items()],
    }


def book_from(spark: SparkSession, rows: dict[str, list[tuple]]) -> LoanBook:
    return LoanBook.from_tables({t: spark.createDataFrame(rows.get(t, []), schemas.SCHEMAS[t]) for t in schemas.TABLES})


def golden_book(spark: SparkSession) -> LoanBook:
    return book_from(spark, tables())
