"""Diagnostics over reported actuals (the BI export) and past forecast reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.dates import as_date_col, yyyymmdd
from ..functions.numeric import safe_div

ALL_CHANNELS = "All"


def growth_multipliers(actuals: DataFrame, after=_dt.date(2023, 7, 31), until=_dt.date(2023, 10, 7),
                       horizons=(7, 14, 28, 90, 120), span_days=55) -> DataFrame:
    """Mean per-date ROAS at day k relative to day 7 over per-channel sums, and the daily growth after day 28.

    Dates in (after, until]; channels other than the 'All' summary.
    """
    daily = (actuals.where((F.col("channel") != ALL_CHANNELS)
                           & (F.col("cohort_date") > as_date_col(after)) & (F.col("cohort_date") <= as_date_col(until)))
             .groupBy("cohort_date")
             .agg(*[F.sum(f"rate_{k}").alias(f"sum_{k}") for k in horizons]))
    usable = daily.where(F.col("sum_7").isNotNull() & (F.col("sum_7") != 0))
    mult = usable.agg(*[F.avg(safe_div(F.col(f"sum_{k}"), F.col("sum_7"))).alias(f"mult_{k}") for k in horizons],
                      F.count(F.lit(1)).alias("dates"))
    return mult.select(*[f"mult_{k}" for k in horizons],
                       ((F.col("mult_90") - F.col("mult_28")) / F.lit(float(span_days))).alias("daily_rate"),
                       F.col("dates").cast("long"))


def _growth(frm: int, to: int = 28):
    return safe_div(F.col(f"rate_{to}") - F.col(f"rate_{frm}"), F.col(f"rate_{frm}"))


def mature_actuals(actuals: DataFrame, as_of=config.AS_OF, min_age=28) -> DataFrame:
    return actuals.where(F.datediff(as_date_col(as_of), F.col("cohort_date")) >= min_age)


def growth_summary(actuals: DataFrame, as_of=config.AS_OF) -> DataFrame:
    """Mean and exact median of the per-cohort relative growth 7->28 and 14->28 ('All' channel)."""
    rows = mature_actuals(actuals.where(F.col("channel") == ALL_CHANNELS), as_of) \
        .select(_growth(7).alias("g7"), _growth(14).alias("g14"))
    stats = rows.agg(F.avg("g7").alias("avg7"), F.avg("g14").alias("avg14"),
                     F.median("g7").alias("med7"), F.median("g14").alias("med14"))
    stacked = F.array(
        F.struct(F.lit("average").alias("statistic"), F.col("avg7").alias("growth_7_28"), F.col("avg14").alias("growth_14_28")),
        F.struct(F.lit("median").alias("statistic"), F.col("med7").alias("growth_7_28"), F.col("med14").alias("growth_14_28")),
    )
    return stats.select(F.inline(stacked))


def channel_profile(actuals: DataFrame, as_of=config.AS_OF) -> DataFrame:
    """Per channel: mean registrations, mean 7->28 growth, and share of the channels' mean registrations."""
    rows = mature_actuals(actuals.where(F.col("channel") != ALL_CHANNELS), as_of)
    prof = rows.groupBy("channel").agg(F.avg("register_new").alias("mean_register_new"),
                                       F.avg(_growth(7)).alias("mean_growth"))
    total = F.sum("mean_register_new").over(Window.partitionBy())
    return prof.withColumn("share", safe_div(F.col("mean_register_new"), total))


def rolling_roas(actuals: DataFrame, rows=14, horizons=(7, 14, 28), channel=ALL_CHANNELS) -> DataFrame:
    """Trailing ``rows``-cohort means of reported ROAS; null unless all ``rows`` values exist."""
    w = Window.partitionBy("channel").orderBy("cohort_date").rowsBetween(-(rows - 1), 0)
    df = actuals.where(F.col("channel") == channel)
    return df.select("cohort_date", *[
        F.when(F.count(f"rate_{k}").over(w) == rows, F.avg(f"rate_{k}").over(w)).alias(f"avg_{k}") for k in horizons
    ])


def earliest_cohorts(actuals: DataFrame, n=10, channel=ALL_CHANNELS) -> DataFrame:
    return actuals.where(F.col("channel") == channel).orderBy("cohort_date", "channel").limit(n)


def forecast_verification(reports: DataFrame, actuals: DataFrame, channel=ALL_CHANNELS) -> DataFrame:
    """Past forecasts beside later reported actuals, flagging immature actuals.

    An actual equal to the next horizon's value has not matured yet (the export
    repeats the value so far); the forecast then stands in for it.
    """
    act = actuals.where(F.col("channel") == channel).select(
        yyyymmdd("cohort_date").alias("date"), F.col("rate_14").alias("actual_14"),
        F.col("rate_28").alias("actual_28"), F.col("rate_35").alias("actual_35"))
    joined = reports.select("report_date", "date", "pred_14", "pred_28").join(act, "date")
    imm14 = F.col("actual_14") == F.col("actual_28")
    imm28 = F.col("actual_28") == F.col("actual_35")
    return joined.select(
        "report_date", "date", "pred_14", "pred_28", "actual_14", "actual_28", "actual_35",
        imm14.alias("immature_14"), imm28.alias("immature_28"),
        F.when(imm14, F.col("pred_14")).otherwise(F.col("actual_14")).alias("effective_14"),
        F.when(imm28, F.col("pred_28")).otherwise(F.col("actual_28")).alias("effective_28"),
    )


def _scored(verified: DataFrame) -> DataFrame:
    return verified.where(F.col("pred_28").isNotNull() & F.col("actual_28").isNotNull())


def ols_trendline(verified: DataFrame) -> DataFrame:
    """Least-squares line actual_28 = intercept + slope * pred_28 per report."""
    g = _scored(verified).groupBy("report_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("actual_28", "pred_28").alias("slope"),
        F.regr_intercept("actual_28", "pred_28").alias("intercept"),
        F.regr_r2("actual_28", "pred_28").alias("r2"),
        F.var_pop("pred_28").alias("vx"),
    )
    no_spread = F.col("vx") == 0
    return g.where(F.col("n") >= 2).select(
        "report_date", F.col("n").cast("long"),
        F.when(no_spread, None).otherwise(F.col("slope")).alias("slope"),
        F.when(no_spread, None).otherwise(F.col("intercept")).alias("intercept"),
        F.when(no_spread, None).otherwise(F.col("r2")).alias("r2"))


def regression_metrics(scored: DataFrame, keys=("report_date",), label="actual_28", pred="pred_28") -> DataFrame:
    """MAE, R squared and rel_mae = (D - MAE)/D, D the mean absolute deviation of labels about their mean."""
    rows = scored.where(F.col(pred).isNotNull() & F.col(label).isNotNull())
    # The means are few; joining them back keeps a large group spread over its tasks.
    means = rows.groupBy(*keys).agg(F.avg(label).alias("_mean"))
    g = rows.join(means, list(keys)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col(label) - F.col(pred))).alias("mae"),
        F.sum((F.col(label) - F.col(pred)) ** 2).alias("sse"),
        F.sum((F.col(label) - F.col("_mean")) ** 2).alias("sst"),
        F.avg(F.abs(F.col(label) - F.col("_mean"))).alias("d"),
    )
    return g.select(*keys, F.col("n").cast("long"), "mae",
                    (F.lit(1.0) - safe_div(F.col("sse"), F.col("sst"))).alias("r2"),
                    safe_div(F.col("d") - F.col("mae"), F.col("d")).alias("rel_mae"))


def feed_date_coverage(feeds: dict) -> DataFrame:
    """First and last cohort date and distinct date count of each named feed."""
    parts = [df.select(F.lit(name).alias("feed"), "cohort_date") for name, df in feeds.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("feed").agg(F.min("cohort_date").alias("first_date"), F.max("cohort_date").alias("last_date"),
                                     F.countDistinct("cohort_date").alias("dates"))
