"""Device days against a day-by-day walk, and installment settlement against its SQL."""

import datetime as dt

import oracle
from folders import sf_dir
from golden import golden_book
from loanlens.book import LoanBook, loan_terms_base, payment_receipts
from loanlens.operators import settlement

AS_OF = dt.date(2023, 3, 31)


def _walk(loan, payments):
    """Enabled days of one loan, one calendar day at a time."""
    start = loan.registration_date.date()
    on = {start + dt.timedelta(n) for n in range(loan.dp_days)}
    free, paid = start + dt.timedelta(loan.dp_days), 0
    for day in sorted({p.day for p in payments}):
        today = [p for p in payments if p.day == day]
        paid += sum(p.base_amount for p in today)
        if paid > loan.price_unlock:
            on |= {day + dt.timedelta(n) for n in range(max((AS_OF - day).days + 1, 0))}
            break
        for p in today:
            if not p.is_down_payment:
                free = max(free, day, start)
                bought = p.base_amount * loan.term_days // loan.price_unlock
                on |= {free + dt.timedelta(n) for n in range(bought)}
                free += dt.timedelta(bought)
    days = [start + dt.timedelta(n) for n in range((AS_OF - start).days + 1)]
    return loan.account_id, sum(d in on for d in days), sum(d not in on for d in days), AS_OF in on


def test_device_days_match_a_daily_walk(spark):
    book = LoanBook.from_parquet(spark, sf_dir("sf0.001"))
    payments = {}
    clean = payment_receipts(book, "amount >= 0 AND year(effective_when) IN (2022, 2023)")
    for p in clean.selectExpr("account_id", "to_date(effective_when) AS day", "base_amount", "is_down_payment").collect():
        if p.day <= AS_OF:
            payments.setdefault(p.account_id, []).append(p)
    loans = [x for x in loan_terms_base(book, "registration_date").collect()
             if x.registration_date and x.registration_date.date() <= AS_OF and (x.price_unlock or 0) > 0
             and (x.term_days or 0) > 0 and x.dp_days is not None]
    got = sorted(tuple(r) for r in settlement.device_days(book, AS_OF).collect())
    assert loans and got == sorted(_walk(x, payments.get(x.account_id, [])) for x in loans)


def test_installment_settlement_matches_sql(spark):
    folder = sf_dir("sf0.001")
    oracle.assert_same(settlement.installment_settlement(LoanBook.from_parquet(spark, folder)), oracle.duck(folder),
                       settlement.INSTALLMENT_SETTLEMENT_SQL)


def test_equal_payments_of_a_day_are_counted_before_they_meet_the_loans(spark):
    plan = settlement.device_days(golden_book(spark))._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    top = next(i for i, line in enumerate(plan) if "Aggregate" in line and "AS times" in line)
    end = next((i for i in range(top + 1, len(plan)) if depth(plan[i]) <= depth(plan[top])), len(plan))
    joins = [line for line in plan[top:end] if "Join" in line]
    assert len(joins) == 1 and "receipt_id" in joins[0]  # below the count, only payments and receipts meet
