"""Sketches, clusters, arrears, forecast and the risk model, on built rows and on
the sf0.01 book."""

import datetime as dt
import os
import tempfile
from collections import Counter

from folders import sf_dir
from golden import book_from, tables
from loanlens.book import LoanBook, payment_receipts
from loanlens.policy import DEFAULT_POLICY
from loanlens.operators import arrears, forecast, graph, lifecycle, risk, sketches
from loanlens.operators.lifecycle import days_to_unlock

D = dt.datetime


def test_clusters_follow_shared_billings_and_receipts(spark):
    rows = tables()
    # accounts 1 and 2 share billing 1; account 3 pays with receipt 1 of account 1
    rows["accounts"] = [r if r[1] != 2 else r[:7] + (1,) + r[8:] for r in rows["accounts"]]
    rows["payments"].append((20, "confirmed", 1, 3, "PAYMENT", False, False))
    rows["payments"].append((21, "confirmed", 99, 4, "PAYMENT", False, False))
    rows["payments"].append((22, "confirmed", 99, 50, "PAYMENT", False, False))
    got = {r.account_id: (r.cluster_id, r.cluster_size) for r in
           graph.linked_account_clusters(book_from(spark, rows)).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 2), 50: (4, 2)}


def test_long_chain_converges(spark):
    # A path 1-2-3-...-40 built from overlapping shared receipts.
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)], "src long, dst long")
    both = edges.unionByName(edges.selectExpr("dst as src", "src as dst"))
    labels = {r.node: r.label for r in graph.connected_components(both).collect()}
    assert set(labels.values()) == {1} and len(labels) == 40


def test_heavy_payers_and_active_accounts(spark):
    book = LoanBook.from_parquet(spark, sf_dir("sf0.01"))
    heavy = {r.account_id: r.share for r in sketches.heavy_payer_accounts(book).collect()}
    counts = Counter(r.account_id for r in book.payments.select("account_id").collect() if r.account_id is not None)
    n = sum(counts.values())
    assert {a for a, c in counts.items() if c > 0.01 * n} <= set(heavy)
    assert all(abs(s - counts[a] / n) < 1e-12 for a, s in heavy.items())
    est = sketches.approx_active_accounts(book).collect()
    assert all(r.active_accounts > 0 and r.payments >= r.active_accounts for r in est)


def test_days_to_unlock_quartiles(spark):
    rows = tables()
    book = book_from(spark, rows)
    got = [tuple(r) for r in days_to_unlock(book).collect()]
    # only account 2 unlocks: registered 2022-08-01, unlocked 2022-10-01
    assert got == [(180, 1, 61, 61, 61)]


def test_arrears_roll_rates_are_shares(spark):
    book = LoanBook.from_parquet(spark, sf_dir("sf0.01"))
    rows = arrears.arrears_roll_rates(book).collect()
    by_from = {}
    for r in rows:
        by_from[r.from_bucket] = by_from.get(r.from_bucket, 0) + r.roll_rate
        assert r.from_bucket in arrears.BUCKETS and r.to_bucket in arrears.BUCKETS
    assert all(abs(v - 1) < 1e-9 for v in by_from.values())
    shares = {r.from_bucket: r.long_run_share for r in rows if r.long_run_share is not None}
    assert abs(sum(shares.values()) - 1) < 1e-6


def test_forecast_covers_the_horizon(spark):
    book = LoanBook.from_parquet(spark, sf_dir("sf0.01"))
    rows = forecast.collections_forecast(book, dt.date(2023, 5, 31), horizon=2).collect()
    assert {r.month for r in rows} == {dt.date(2023, 6, 1), dt.date(2023, 7, 1)}
    assert all(r.scheduled_due > 0 and r.forecast_collection >= 0 for r in rows)


def test_risk_model_scores_every_loan(spark):
    book = LoanBook.from_parquet(spark, sf_dir("sf0.01"))
    out = tempfile.mkdtemp(prefix="risk-")
    scores = risk.first_payment_risk_model(book, out).collect()
    loans = book.accounts.join(book.billings.withColumnRenamed("id", "billing_id"), "billing_id").count()
    assert len(scores) == loans
    assert all(0.0 <= r.risk <= 1.0 for r in scores)
    quality = spark.read.parquet(os.path.join(out, "quality")).collect()[0]
    assert quality.test_loans > 0 and quality.test_auc > 0.55


def test_portfolio_at_risk_is_a_share_of_outstanding(spark):
    book = LoanBook.from_parquet(spark, sf_dir("sf0.01"))
    rows = arrears.portfolio_at_risk(book).collect()
    assert rows and all(0 <= r.at_risk <= r.outstanding and 0.0 <= r.par <= 1.0 for r in rows)
    states = arrears.loan_month_states(book)
    for r in rows[:3]:
        active = states.where((states.month == r.month) & (states.bucket != "paid_off"))
        assert active.count() == r.loans


def test_merchant_arrears_adds_up_to_the_loan_balances(spark):
    book = LoanBook.from_parquet(spark, sf_dir("sf0.01"))
    rows = arrears.merchant_arrears(book).collect()
    assert rows and all(r.loans_in_arrears <= r.loans and r.arrears >= 0 for r in rows)
    assert [r.arrears for r in rows] == sorted((r.arrears for r in rows), reverse=True)
    known = {r.id for r in book.organizations.select("id").collect()}
    per_loan = lifecycle.loan_balances(book, dt.date(2023, 8, 31), DEFAULT_POLICY, "organization_id").collect()
    want = {}
    for r in per_loan:
        if r.organization_id in known:
            want[r.organization_id] = want.get(r.organization_id, 0) + max(r.due_to_date - r.paid_to_date, 0)
    assert {r.merchant_id: r.arrears for r in rows} == want


def _brute_quantiles(rows, fractions):
    by_key = {}
    for k, v, w in rows:
        by_key.setdefault(k, []).append((v, w))
    out = {}
    for k, vals in by_key.items():
        vals.sort()
        n = sum(w for _, w in vals)
        got = [n]
        for num, den in fractions.values():
            cum = 0
            for v, w in vals:
                cum += w
                if cum * den >= n * num:
                    got.append(v)
                    break
        out[k] = tuple(got)
    return out


def test_weighted_quantiles_match_brute_force(spark):
    fractions = {"median": (1, 2), "p90": (9, 10), "low": (1, 100)}
    # Small keys, a null key, negative and very large values, equal values, heavy weights.
    rows = [(1, 5, 1), (1, 7, 1), (1, 7, 3), (1, 900, 1), (2, -3, 2), (2, 2 ** 40, 1), (2, -(2 ** 50), 1),
            (None, 0, 4), (None, 65536, 1), (None, 65535, 1), (3, 2 ** 62, 7), (3, 1, 1)]
    rows += [(4, (i * 7919) % 100003, 1 + i % 3) for i in range(3000)]
    hist = spark.createDataFrame(rows, "k long, v long, w long")
    got = {r.k: (r.n, r.median, r.p90, r.low)
           for r in sketches.weighted_quantiles(hist, "k", "v", "w", fractions).collect()}
    assert got == _brute_quantiles(rows, fractions)


def test_payment_amount_quantiles_match_brute_force(spark, book_odd):
    got = {r.merchant_id: (r.payments, r.median, r.p90)
           for r in sketches.payment_amount_quantiles(book_odd).collect()}
    # Every clean non-down payment-receipt match, once per matching accounts row.
    pr = payment_receipts(book_odd, "amount >= 0 AND year(effective_when) IN (2022, 2023)").where(
        "NOT coalesce(is_down_payment, false)")
    acc = book_odd.accounts.select(book_odd.accounts.id.alias("a_id"), "organization_id")
    matches = pr.join(acc, pr.account_id == acc.a_id).select("organization_id", "base_amount").collect()
    rows = [(r.organization_id, r.base_amount, 1) for r in matches]
    assert got == _brute_quantiles(rows, {"median": (1, 2), "p90": (9, 10)})


def test_long_run_share_is_exact_for_a_cycling_chain():
    # current and 1-30 alternate (a cycle); 31-60 drains into that cycle; 61-90 drains
    # into 90+, which keeps its loans. Starting evenly, the cycle ends up holding 3/5 of
    # the loans split evenly, and 90+ holds 2/5.
    counts = {("current", "1-30"): 3, ("1-30", "current"): 2, ("31-60", "current"): 1,
              ("61-90", "90+"): 1, ("90+", "90+"): 1}
    share = arrears._stationary(counts)
    want = {"current": 0.3, "1-30": 0.3, "31-60": 0.0, "61-90": 0.0, "90+": 0.4}
    assert all(abs(share[b] - want[b]) < 1e-12 for b in want)
