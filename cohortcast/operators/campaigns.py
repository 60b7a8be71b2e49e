"""Campaign and network views of young cohorts: revenue forecasts, attribution checks and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.arrays import floor_in
from ..functions.dates import as_date_col, local_date
from ..functions.numeric import finite_or_null, safe_div
from .forecast import knot_value
from .modeling import cohort_prediction_sums

CAMPAIGN = ("cohort_date", "media_source", "campaign_id")
RETENTION_DAYS = (1, 3, 7, 14, 28)


def campaign_forecast(features: DataFrame, bank: DataFrame, cost: DataFrame, as_of=config.AS_OF,
                      targets=(56, 100, 133)) -> DataFrame:
    """Predicted revenue and ROAS per campaign cohort at the target days.

    ``features`` holds the accounts' features with their campaign.  Each cohort uses the models of
    the largest known day below its age, as the features of that day are complete.  Revenue is null
    where the bank lacks the model, ROAS also where the cohort has no cost.
    """
    age = F.datediff(as_date_col(as_of), F.col("cohort_date"))
    features = features.withColumn("known_days", bank.agg(F.collect_set("available_day")).scalar()) \
        .withColumn("known_day", floor_in(F.col("known_days"), age - 1))
    cohorts = features.groupBy(*CAMPAIGN).agg(F.count(F.lit(1)).alias("installs"), F.first("known_day").alias("available_day"))
    sums = cohort_prediction_sums(features, bank.where(F.col("target_day").isin(*targets)), keys=CAMPAIGN)
    revenue = sums.groupBy(*CAMPAIGN, "available_day").agg(*[
        F.max(F.when(F.col("target_day") == y, F.col("pred_sum"))).alias(f"revenue_{y}") for y in targets])
    spend = cost.groupBy(*CAMPAIGN).agg(F.sum("cost").alias("cost"))
    return cohorts.join(revenue, [*CAMPAIGN, "available_day"], "left").join(spend, list(CAMPAIGN), "left").select(
        *CAMPAIGN, F.col("available_day").cast("int").alias("available_day"), "installs", "cost",
        *[f"revenue_{y}" for y in targets],
        *[safe_div(F.col(f"revenue_{y}"), F.col("cost")).alias(f"roas_{y}") for y in targets])


def revenue_outlook(frame: DataFrame, as_of=config.AS_OF, weeks: int = 13) -> DataFrame:
    """Revenue that the cohorts of a forecast frame will still bring in, per ad network and week.

    A cohort's ROAS runs in straight lines through its forecast knots; a week's revenue is the cost
    times the rise of that curve.  Cohorts without a finite cost or with a missing knot are left out.
    """
    points = F.array(*[F.struct(F.lit(d).alias("day"), knot_value(d).alias("roas"))
                       for d in (7, *config.PAYBACK_KNOTS)])

    def roas_at(day):
        before = F.element_at(F.filter("points", lambda p: p["day"] <= day), -1)
        after = F.get(F.filter("points", lambda p: p["day"] >= day), 0)
        share = F.coalesce(F.try_divide(day - before["day"], after["day"] - before["day"]), F.lit(0.0))
        return before["roas"] + share * (after["roas"] - before["roas"])

    # The generator keeps the optimizer from copying the long forecast expressions into every use below.
    weekly = frame.select("media_source", "age_days", finite_or_null(F.col("cost")).alias("cost"), points.alias("points"),
                          F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week"))
    end = F.col("age_days") + 7 * F.col("week")
    whole = F.col("cost").isNotNull() & ~F.exists("points", lambda p: p["roas"].isNull())
    gained = weekly.select("media_source", "week", F.when(whole, F.col("cost") * (roas_at(end) - roas_at(end - 7))).alias("revenue"))
    return gained.groupBy("media_source", "week").agg(
        F.count("revenue").alias("cohorts"), F.sum("revenue").alias("revenue")).where("cohorts > 0").select(
        "media_source", "week", F.date_add(as_date_col(as_of), 7 * (F.col("week") - 1)).alias("week_start"), "cohorts", "revenue")


def attribution_reconciliation(cost: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts that the cost feed lists per campaign cohort against the accounts' own attribution.

    ``matched`` ids belong to the cohort that lists them, ``elsewhere`` to another or none, ``unknown``
    to no account; ``missing`` accounts belong to the cohort without being listed.
    """
    own = accounts.select("account_id", F.struct(local_date("register_time").alias("cohort_date"), "media_source",
                                                 "campaign_id").alias("own"))
    listed = cost.select(F.struct(*CAMPAIGN).alias("cohort"), F.explode_outer("account_ids").alias("account_id")).distinct()
    found = listed.join(own, "account_id", "left").groupBy("cohort").agg(
        F.count("account_id").alias("listed"), F.count_if(F.col("own") == F.col("cohort")).alias("matched"),
        F.count("own").alias("known"))
    members = own.where(" and ".join(f"own.{c} is not null" for c in CAMPAIGN)).groupBy(F.col("own").alias("cohort")).agg(
        F.count(F.lit(1)).alias("members"))
    n = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("listed", "matched", "known", "members")}
    return found.join(members, "cohort", "full").select(
        "cohort.*", n["listed"].alias("listed"), n["matched"].alias("matched"), (n["known"] - n["matched"]).alias("elsewhere"),
        (n["listed"] - n["known"]).alias("unknown"), (n["members"] - n["matched"]).alias("missing"))


def cohort_retention(cohorts: DataFrame, events: DataFrame, as_of=config.AS_OF, days=RETENTION_DAYS) -> DataFrame:
    """Share of each cohort's accounts with an event on the k-th day after registration, per ad network.

    ``events`` holds each event once.  They are reduced to one row per account and date before the
    join, so that a very active account weighs no more than others.  Days after ``as_of`` are null.
    """
    active = events.groupBy("account_id", "event_date").agg(F.max("event_time").alias("last"))
    day = F.datediff("event_date", "cohort_date")
    seen = active.join(cohorts, "account_id").where((F.col("last") > F.col("register_time")) & day.isin(*days)) \
        .select("cohort_date", "media_source", day.alias("day"))
    rows = cohorts.select("cohort_date", "media_source", F.lit(0).alias("day")).unionByName(seen)
    counts = rows.groupBy("cohort_date", "media_source").agg(
        F.count_if(F.col("day") == 0).alias("installs"), *[F.count_if(F.col("day") == k).alias(f"active_{k}") for k in days])
    return counts.select("cohort_date", "media_source", "installs", *[
        F.when(F.date_add("cohort_date", k) <= as_date_col(as_of), F.col(f"active_{k}") / F.col("installs")).alias(f"retention_{k}")
        for k in days])
