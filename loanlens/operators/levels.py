"""Months in which a merchant's sales settle on another level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.book import LoanBook, loans
from loanlens.functions.expressions import month_start


def level_starts(values: np.ndarray, penalty: float) -> list[int]:
    """Where the levels of a series begin, in the division that has the least squared distance
    of values from their level's mean plus ``penalty`` for each level. The best division up to
    each place is built from those before it."""
    total, square = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values**2))
    least, start = [0.0], [0]
    for end in range(1, len(values) + 1):
        first = np.arange(end)
        spread = square[end] - square[first] - (total[end] - total[first]) ** 2 / (end - first)
        cost = np.array(least) + np.maximum(spread, 0) + penalty
        start.append(int(cost.argmin()))
        least.append(float(cost.min()))
    found, end = [], len(values)
    while end:
        end = start[end]
        found.append(end)
    return found[::-1]


def sales_change_points(book: LoanBook, weight: float = 2.0) -> DataFrame:
    """``merchant_id, month, level_before, level, change``: each month from which a merchant's
    monthly sales stay on another level, the mean sales of both levels and their relative change
    (null after a level of 0).

    A level must explain more than chance would: it costs ``weight`` * ln(months) times the
    variance of the month-to-month noise, taken from the median step between months. Months without sales between a
    merchant's first and the book's last month of sales count as 0; undated and unpriced loans
    are left out. Loans are summed per merchant and month first, so a merchant's series has one
    number a month."""
    sold = loans(book, "organization_id", billing_cols=("price_unlock", "created_when")).where(
        F.col("organization_id").isNotNull() & F.col("billing_created").isNotNull()).groupBy(
        F.col("organization_id").alias("merchant_id"), month_start("billing_created").alias("month")).agg(
        F.coalesce(F.sum("price_unlock"), F.lit(0)).cast("double").alias("sales"))
    last = loans(book, billing_cols=("created_when",)).agg(F.max(month_start("billing_created"))).scalar()

    def levels(series: pd.DataFrame) -> pd.DataFrame:
        series = series.set_index(pd.PeriodIndex(series["month"], freq="M")).sort_index()
        months = pd.period_range(series.index[0], pd.Period(series["last"].iloc[0], "M"), freq="M")
        values = series["sales"].reindex(months, fill_value=0.0).to_numpy()
        noise = np.median(np.abs(np.diff(values))) / (math.sqrt(2) * 0.6745) if len(values) > 1 else 0.0
        starts = level_starts(values, max(weight * noise**2 * math.log(len(values) + 1), 1e-9 * float((values**2).sum())))
        means = [float(part.mean()) for part in np.split(values, starts[1:])]
        return pd.DataFrame({
            "merchant_id": series["merchant_id"].iloc[0], "month": pd.Series([months[i].start_time.date() for i in starts[1:]], dtype=object),
            "level_before": means[:-1], "level": means[1:], "change": [b / a - 1 if a else None for a, b in zip(means, means[1:])]})

    return sold.withColumn("last", last).groupBy("merchant_id").applyInPandas(
        levels, "merchant_id long, month date, level_before double, level double, change double")
