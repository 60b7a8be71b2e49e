"""How well ROAS growth learned at different levels forecasts new cohorts, tried out on the past."""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.dates import as_date_col
from ..functions.numeric import safe_div
from .forecast import growth_ratio

#: A campaign's own growth counts as much as its network's once it rests on this many cohorts.
NETWORK_COHORTS = 10


def past_growth(ratios: DataFrame, keys, ages=config.HISTORY_AGES, pairs=config.GROWTH_PAIRS) -> DataFrame:
    """Per ``keys`` and cohort date: mean growth ``g_{to}`` known once the date's cohorts are ``ages[0]`` days old.

    Only cohorts that had reached ``to`` by then, and were at most ``ages[1]`` days old, count; ``n_{to}``
    is their number.  Cohorts are summed per date first, so a window holds one row per date.
    """
    daily = ratios.groupBy(*keys, "cohort_date").agg(*[f(f"ratio_{t}").alias(f"{name}_{t}")
                                                       for _, t in pairs for name, f in (("sum", F.sum), ("count", F.count))])
    by_date = Window.partitionBy(*(keys or [F.lit(0)])).orderBy(F.unix_date("cohort_date").cast("long"))
    columns = []
    for _, t in pairs:
        known = by_date.rangeBetween(ages[0] - ages[1], ages[0] - t)
        n = F.coalesce(F.sum(f"count_{t}").over(known), F.lit(0))
        columns += [safe_div(F.sum(f"sum_{t}").over(known), n).alias(f"g_{t}"), n.alias(f"n_{t}")]
    return daily.select(*keys, "cohort_date", *columns)


def growth_backtest(roi: DataFrame, as_of=config.AS_OF, horizons=(14, 28, 56, 90), pairs=config.GROWTH_PAIRS,
                    network_cohorts: int = NETWORK_COHORTS) -> DataFrame:
    """Count, bias and mean absolute relative error of forecasts made when each cohort was 7 days old.

    Growth is learned from ``all`` cohorts, from those of the ``network``, from those of the ``campaign``,
    or ``pooled``: the campaign's growth drawn towards its network's, the more the fewer cohorts it rests
    on.  A forecast counts if all four levels could make it and the horizon was reached by ``as_of``.
    """
    ratios = roi.select("media_source", "campaign_id", "cohort_date", *[growth_ratio(f, t).alias(f"ratio_{t}") for f, t in pairs])
    known = roi
    for level, keys in (("all", []), ("network", ["media_source"]), ("campaign", ["media_source", "campaign_id"])):
        growth = past_growth(ratios, keys, pairs=pairs)
        known = known.join(growth.select(*keys, "cohort_date", *[F.col(f"{c}_{t}").alias(f"{level}_{c}_{t}") for _, t in pairs for c in "gn"]),
                           [*keys, "cohort_date"])

    def growth_of(level: str, t: int) -> Column:
        if level != "pooled":
            return F.col(f"{level}_g_{t}")
        n = F.col(f"campaign_n_{t}")
        return (n * F.col(f"campaign_g_{t}") + network_cohorts * F.col(f"network_g_{t}")) / (n + network_cohorts)

    levels = ("all", "network", "campaign", "pooled")
    forecasts = F.array(*[F.struct(F.lit(k).alias("horizon"), F.col(f"r_{k}").alias("roas"), F.array(*[
        F.struct(F.lit(level).alias("level"), reduce(mul, [1 + growth_of(level, t) for _, t in pairs if t <= k], F.col("r_7")).alias("forecast"))
        for level in levels]).alias("by_level")) for k in horizons])
    judged = known.select("cohort_date", F.inline(forecasts)).where(
        (F.date_add("cohort_date", F.col("horizon")) <= as_date_col(as_of)) & (F.col("roas") != 0)
        & F.forall("by_level", lambda x: x["forecast"].isNotNull()))
    error = (F.col("forecast") - F.col("roas")) / F.abs("roas")
    return judged.select("horizon", "roas", F.inline("by_level")).groupBy("level", "horizon").agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg(error).alias("bias"), F.avg(F.abs(error)).alias("mean_abs_error"))
