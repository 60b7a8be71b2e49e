"""Cohort-level roll-ups and the comparison of event data with the ad-cost feed.

Everything here aggregates per cohort date (or campaign and date) after the
per-account features are built, so the shuffles carry at most one partial row
per cohort and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import MICROS_PER_HOUR, elapsed_micros
from ..functions.numeric import safe_div
from .joins import join_split_hot

ROLLUP_NET = (7, 14, 28, 56, 100)


def media_cost_daily(cost: DataFrame) -> DataFrame:
    """Daily totals of the parsed cost feed over all networks and campaigns (null-only sums are 0)."""
    g = cost.groupBy("cohort_date").agg(
        F.sum("cost").alias("cost"), F.sum("revenue_d7").alias("revenue_d7"),
        F.sum("withdraw_d7").alias("withdraw_d7"), F.sum("api_installs").alias("api_installs"))
    return g.select("cohort_date", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("cost", "revenue_d7", "withdraw_d7")],
                    F.coalesce(F.col("api_installs"), F.lit(0)).cast("long").alias("api_installs"))


def cohort_rollup(features: DataFrame, net=ROLLUP_NET) -> DataFrame:
    """Per cohort date: installs and sums of p7, w7, ad7 and net revenue at the given horizons."""
    return features.groupBy("cohort_date").agg(
        F.count(F.lit(1)).alias("installs"), F.sum("p7").alias("p7"), F.sum("w7").alias("w7"),
        F.sum("ad7").alias("ad7"), *[F.sum(f"net{k}").alias(f"net{k}") for k in net])


def reconciliation(rollup: DataFrame, daily_cost: DataFrame) -> DataFrame:
    """Cost feed against event data per cohort date, through four ratios (null on a 0 or null divisor)."""
    j = rollup.join(daily_cost, "cohort_date")
    return j.select(
        "cohort_date", "installs", "api_installs", "p7", "cost", "revenue_d7", "withdraw_d7",
        safe_div(F.col("revenue_d7") - F.col("p7"), F.col("p7")).alias("payment_increase"),
        safe_div(F.col("api_installs") - F.col("installs"), F.col("installs")).alias("installs_difference"),
        safe_div(F.col("withdraw_d7"), F.col("revenue_d7")).alias("withdrawn_ratio"),
        (safe_div(F.col("revenue_d7"), F.col("api_installs")) - F.lit(1.0)).alias("rpi_increase"),
    )


def roas_from_events(recon: DataFrame, rollup: DataFrame, net=ROLLUP_NET) -> DataFrame:
    j = recon.select("cohort_date", "cost", "withdraw_d7").join(rollup, "cohort_date")
    cost = F.col("cost")
    return j.select("cohort_date", "cost", *[safe_div(F.col(f"net{k}"), cost).alias(f"roas_{k}") for k in net],
                    safe_div(F.col("p7"), cost).alias("p7_roas"), safe_div(F.col("ad7"), cost).alias("ad7_roas"),
                    safe_div(F.col("withdraw_d7"), cost).alias("withdraw_d7_roas"))


def ratio_parts() -> dict:
    """Numerator and denominator of each reconciliation ratio."""
    return {
        "payment_increase": (F.col("revenue_d7") - F.col("p7"), F.col("p7")),
        "installs_difference": (F.col("api_installs") - F.col("installs"), F.col("installs")),
        "withdrawn_ratio": (F.col("withdraw_d7"), F.col("revenue_d7")),
        "rpi_increase": (F.col("revenue_d7"), F.col("api_installs")),
    }


def nonfinite_ratio_audit(recon: DataFrame) -> DataFrame:
    """One row per cohort date and ratio whose numerator or denominator is null or whose denominator is 0."""
    cells = F.array(*[F.struct(F.lit(name).alias("ratio"), num.cast("double").alias("numerator"),
                               den.cast("double").alias("denominator"))
                      for name, (num, den) in ratio_parts().items()])
    rows = recon.select("cohort_date", F.inline(cells))
    return rows.where(F.col("numerator").isNull() | F.col("denominator").isNull() | (F.col("denominator") == 0))


def comparison_series(recon: DataFrame, rollup: DataFrame,
                      variables=("installs", "api_installs", "p7", "revenue_d7", "w7", "withdraw_d7")) -> DataFrame:
    """Long form (cohort_date, variable, value) of event-side and feed-side totals; nulls kept."""
    j = recon.join(rollup.select("cohort_date", "w7"), "cohort_date")
    wide = j.select("cohort_date", *[F.col(v).cast("double").alias(v) for v in variables])
    return wide.unpivot("cohort_date", list(variables), "variable", "value")


def campaign_cohort_roas(features: DataFrame, cost: DataFrame) -> DataFrame:
    """Event-based ROAS per (cohort date, network, campaign) against that campaign's spend."""
    keys = ["cohort_date", "media_source", "campaign_id"]
    ev = features.where(F.col("campaign_id").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("installs"), F.sum("net7").alias("net7"), F.sum("net28").alias("net28"))
    spend = cost.groupBy(*keys).agg(F.sum("cost").alias("cost"))
    j = ev.join(spend, keys)
    return j.select(*keys, "installs", "net7", "net28", "cost",
                    safe_div(F.col("net7"), F.col("cost")).alias("roas_7"),
                    safe_div(F.col("net28"), F.col("cost")).alias("roas_28"))


def withdrawal_funnel(pairs: DataFrame, cohorts: DataFrame, hot: list | None = None) -> DataFrame:
    """Per cohort date: applications, how many succeeded, gross applied, mean hours to success.

    Pairs are first reduced per application (one row each), then per cohort date.
    """
    j = join_split_hot(pairs, cohorts.select("account_id", "cohort_date"), "account_id", hot)
    hours = elapsed_micros("apply_time", "success_time") / F.lit(float(MICROS_PER_HOUR))
    per_app = j.groupBy("apply_uuid", "cohort_date").agg(
        F.max("apply_gross").alias("apply_gross"),
        F.count("success_uuid").alias("successes"),
        F.sum(hours).alias("hours"))
    g = per_app.groupBy("cohort_date").agg(
        F.count(F.lit(1)).alias("applications"), F.count_if(F.col("successes") > 0).alias("succeeded"),
        F.sum("apply_gross").alias("applied_gross"), F.sum("hours").alias("_h"), F.sum("successes").alias("_n"))
    return g.select("cohort_date", "applications", "succeeded", "applied_gross",
                    safe_div(F.col("_h"), F.col("_n")).alias("mean_hours"))


def roas_comparison(recon: DataFrame, rollup: DataFrame, pred_sums: DataFrame, reported: DataFrame) -> DataFrame:
    """Three rows per cohort date with reported actuals: reported, predicted and computed day-28 ROAS."""
    j = (recon.select("cohort_date", "cost").join(reported.select("cohort_date", "rate_28"), "cohort_date")
         .join(rollup.select("cohort_date", "net28"), "cohort_date")
         .join(pred_sums.select("cohort_date", "pred_sum"), "cohort_date", "left"))
    series = {"reported_28": F.col("rate_28"), "predicted_28": safe_div(F.col("pred_sum"), F.col("cost")),
              "computed_28": safe_div(F.col("net28"), F.col("cost"))}
    return j.select("cohort_date", F.inline(F.array(*[
        F.struct(F.lit(name).alias("variable"), value.alias("value")) for name, value in series.items()])))


def install_weights(rollup: DataFrame) -> DataFrame:
    return rollup.select("cohort_date", "installs", F.log1p(F.col("installs").cast("double")).alias("weight"))
