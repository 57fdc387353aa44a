"""Days on which a campaign's daily spend moved to a new lasting level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.operators.touch import UTM

SHORTEST_RUN = 3


def level_starts(values: np.ndarray, shortest: int = SHORTEST_RUN) -> list[int]:
    """Where the runs of constant level begin that describe ``values`` at the least cost.

    A run costs the squared deviations from its mean, and ``3 ln(n)`` times the noise, which is half of
    the mean squared difference between neighbours. The best way to cut the first values is extended
    value by value. Of equally cheap cuts the one with the fewest runs is taken.
    """
    n = len(values)
    noise = np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0.0
    if n < 2 * shortest or not noise:
        return [0]
    scaled = (values - values.mean()) / np.sqrt(noise)
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (scaled, scaled**2))
    best, runs, start = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[0] = 0.0
    for end in range(shortest, n + 1):
        begin = np.arange(end - shortest + 1)
        cost = best[begin] + squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin) + 3 * np.log(n)
        least = cost.min()
        equal = np.flatnonzero(cost <= least + 1e-9 * (1 + abs(least))) if np.isfinite(least) else begin[:1]
        start[end] = equal[runs[equal].argmin()]
        best[end], runs[end] = least, runs[start[end]] + 1
    found, end = [], n
    while end:
        end = int(start[end])
        found.append(end)
    return found[::-1]


def campaign_spend_change_points(vk_ads: DataFrame, ya_ads: DataFrame) -> DataFrame:
    """Per UTM triple, the runs of days with one level of spend: ``first_day, last_day, days, level``.

    Spend is summed per campaign and day before the campaigns are dealt out, so a task holds
    one number per day of a campaign.
    """
    daily = (vk_ads.unionByName(ya_ads).groupBy(*UTM, "campaign_date").agg(F.sum("daily_spent").alias("spent"))
             .where("spent is not null"))

    def runs(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("campaign_date", ignore_index=True)
        first = level_starts(series["spent"].to_numpy(float))
        run = np.repeat(np.arange(len(first)), np.diff([*first, len(series)]))
        days = series.groupby(run).agg(first_day=("campaign_date", "first"), last_day=("campaign_date", "last"), days=("spent", "size"), level=("spent", "mean"))
        return pd.concat([series.loc[[0] * len(days), list(UTM)].reset_index(drop=True), days.reset_index(drop=True)], axis=1)

    schema = ", ".join(f"{c} string" for c in UTM) + ", first_day date, last_day date, days long, level double"
    return daily.groupBy(*UTM).applyInPandas(runs, schema)
