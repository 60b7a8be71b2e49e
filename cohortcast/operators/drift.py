"""Level shifts: the dates at which a campaign's ROAS moved to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .forecast import SEGMENT

#: Fewest successive cohorts that make a level.
MIN_RUN = 7


def best_cuts(values: np.ndarray, min_run: int = MIN_RUN) -> list[int]:
    """Where the runs of ``values`` begin in the cut with the least total cost.

    A run costs the squared deviations from its mean plus 2 v ln(n), v being half the mean squared
    difference between successive values: noise alone rarely pays for a cut, whatever its size.
    """
    n = len(values)
    noise = np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0.0
    if n < 2 * min_run or noise == 0:
        return [0]
    values = values - values.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (values, values**2))
    least, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    least[0] = 0
    for end in range(min_run, n + 1):
        start = np.arange(end - min_run + 1)
        cost = least[start] + squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        cut[end] = cost.argmin()
        least[end] = cost[cut[end]] + 2 * noise * np.log(n)
    starts = [int(cut[n])]
    while starts[-1]:
        starts.append(int(cut[starts[-1]]))
    return starts[::-1]


def level_shifts(roi: DataFrame, rate: str = "r_7", min_run: int = MIN_RUN) -> DataFrame:
    """One row per campaign and level of its ``rate``: first and last cohort date, cohorts, mean and change.

    Cohorts without a rate are left out and the gaps closed.  A campaign has one row per cohort date, so
    the series that a task cuts are bounded by the calendar.
    """
    def runs(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("cohort_date")
        values, dates = series["rate"].to_numpy(), series["cohort_date"].to_numpy()
        starts = best_cuts(values, min_run)
        ends = [*starts[1:], len(values)]
        means = [values[a:b].mean() for a, b in zip(starts, ends)]
        return pd.DataFrame({
            "media_source": series["media_source"].iloc[0], "campaign_id": series["campaign_id"].iloc[0],
            "first_date": dates[starts], "last_date": dates[[e - 1 for e in ends]],
            "cohorts": [b - a for a, b in zip(starts, ends)], "mean_roas": means,
            "change": [None, *np.diff(means)]})

    rates = roi.select(*SEGMENT, "cohort_date", F.col(rate).alias("rate")).where("rate is not null")
    return rates.groupBy(*SEGMENT).applyInPandas(
        runs, "media_source string, campaign_id string, first_date date, last_date date, cohorts long, mean_roas double, change double")
