"""Names that are alike and levels of sales against exhaustive searches."""

import datetime as dt
import itertools
import random

import numpy as np

from golden import CREATED, D, book_from, golden_book, tables
from loanlens.operators import levels, names


def merchants(spark, listed):
    rows = [(i, name, False, CREATED, 1, "KES", 1, "gold") for i, name in listed]
    return book_from(spark, {"organizations": rows})


def test_names_that_differ_by_accents_spaces_or_spelling(spark):
    listed = [(1, "Bábanyo Electronics"), (2, " babanyo  electronics "), (3, "Babanio Electronics"), (4, "Banio Electronics"), (5, "Kamo Traders"),
              (6, "Kame"), (7, "Kamo"), (8, "Kam"), (9, "Kan"), (10, None), (11, " – "), (12, "KAM.")]
    rows = {r.merchant_id: (r.same_as, r.merchants) for r in names.merchant_name_matches(merchants(spark, listed), edits=2).collect()}
    # 4 is two letters from 3, which is one from 1. Short names must agree.
    assert rows == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 6: (6, 2), 7: (6, 2), 8: (8, 2), 12: (8, 2)}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_no_pair_of_similar_names_is_missed(spark):
    pick = random.Random(6)
    made = sorted({"".join(pick.choices("abc", k=pick.randint(3, 12))) for _ in range(150)})
    found = names.name_links(spark.createDataFrame(list(enumerate(made)), "node long, plain string"), 2).collect()
    expected = {(i, j) for (i, a), (j, b) in itertools.permutations(enumerate(made), 2) if edits(a, b) <= min(2, len(a) // 4, len(b) // 4)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 50


def test_levels_are_the_best_division():
    pick = np.random.default_rng(7)
    for _ in range(30):
        values = np.round(pick.normal(0, 1, 9) + np.repeat(pick.integers(0, 6, 3), 3), 2)
        cost = lambda cuts: sum(((p - p.mean()) ** 2).sum() + 3 for p in np.split(values, cuts))
        every = [list(cuts) for k in range(9) for cuts in itertools.combinations(range(1, 9), k)]
        assert abs(cost(levels.level_starts(values, 3)[1:]) - min(map(cost, every))) < 1e-9


def test_change_points_of_a_merchant(spark):
    # Merchant 1 sells 10 to 12 a month, then about 50 from July; merchant 2 stops after March; merchant 3 has one month.
    amounts = [10, 12, 11, 10, 12, 11, 50, 52, 51, 50, 52, 51]
    loans = {m: (1, 20, D(2022, m, 5), 90, D(2022, m, 5), 1, amount, 7) for m, amount in enumerate(amounts, 1)}
    loans |= {20 + m: (2, 20, D(2022, m, 5), 90, D(2022, m, 5), 1, 30, 7) for m in range(1, 4)} | {40: (3, 20, D(2022, 12, 5), 90, D(2022, 12, 5), 1, 30, 7)}
    rows = levels.sales_change_points(book_from(spark, tables(loans, {}))).orderBy("merchant_id").collect()
    assert [(r.merchant_id, r.month, r.level_before, r.level) for r in rows] == [(1, dt.date(2022, 7, 1), 11, 51), (2, dt.date(2022, 4, 1), 30, 0)]
    assert [round(r.change, 6) for r in rows] == [round(40 / 11, 6), -1]


def test_without_merchants_or_loans(spark):
    empty = book_from(spark, {})
    assert names.merchant_name_matches(empty).count() == levels.sales_change_points(empty).count() == 0
    assert names.merchant_name_matches(golden_book(spark)).count() == 3  # "merchant 1" to "merchant 3"
