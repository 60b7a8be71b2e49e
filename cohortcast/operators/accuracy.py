"""Accuracy of published forecasts: their errors against later actuals, and the day-100 error grid.

The archive and the actuals hold one row per campaign, cohort and (report or horizon) day, so both
grow with the number of campaigns.  Actuals are first laid out with one column per horizon; a report
then meets all its horizons in one join row, and the 17 pairs of a report are made after the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.arrays import floor_in
from ..functions.dates import as_date_col, parse_yyyymmdd
from ..functions.numeric import finite_or_null

COHORT = ("cohort_date", "media_source", "campaign_id")


def forecast_errors(archive: DataFrame, actuals: DataFrame, as_of=config.AS_OF, days=config.REPORT_HORIZONS) -> DataFrame:
    """One row per report row and horizon whose forecast can be judged: its relative ``error``.

    A horizon counts if it lay ahead on the report date, has been reached by ``as_of``, and has both
    a forecast and a non-zero actual.  Repeated rows count once; reports of an invalid date are left out.
    """
    later = actuals.groupBy(*COHORT).agg(*[
        F.max(F.when(F.col("day") == k, finite_or_null(F.col("roas")))).alias(f"roas_{k}") for k in days])
    reports = archive.select("report_date", parse_yyyymmdd(F.col("date")).alias("cohort_date"), "media_source",
                             "campaign_id", *[finite_or_null(F.col(f"pred_{k}")).alias(f"pred_{k}") for k in days])
    pairs = F.array(*[F.struct(F.lit(k).cast("int").alias("horizon"), F.col(f"pred_{k}").alias("pred"),
                               F.col(f"roas_{k}").alias("roas")) for k in days])
    joined = reports.where(F.col("cohort_date").isNotNull()).distinct().join(later, list(COHORT))
    judged = joined.select(*COHORT, F.datediff("report_date", "cohort_date").cast("int").alias("age_days"), F.inline(pairs))
    return judged.where((F.col("horizon") > F.col("age_days"))
                        & (F.date_add("cohort_date", F.col("horizon")) <= as_date_col(as_of))
                        & F.col("pred").isNotNull() & (F.col("roas") != 0)) \
        .withColumn("error", (F.col("pred") - F.col("roas")) / F.abs("roas"))


def error_by_horizon(errors: DataFrame) -> DataFrame:
    """Count, bias, mean and 90th percentile of the absolute error per horizon and age at the report date."""
    size = F.abs("error")
    return errors.groupBy("horizon", "age_days").agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg("error").alias("bias"), F.avg(size).alias("mean_abs_error"),
        F.percentile(size, 0.9).alias("p90_abs_error"))


def recalibrated_grid(errors: DataFrame, roi: DataFrame, grid: DataFrame) -> DataFrame:
    """The cells of ``grid`` with the mean absolute error of the forecasts that fall into them.

    A forecast belongs to the largest availability not above its age and the largest cohort size not
    above its device count.  A cell without forecasts keeps its tabulated ``d100``.
    """
    cells = grid.distinct()
    steps = cells.agg(F.collect_set("response_availability")).scalar()
    sizes = cells.agg(F.collect_set("cohort_size")).scalar()
    counted = errors.join(roi.select(*COHORT, "new_device_count"), list(COHORT))
    placed = counted.withColumns({"steps": steps, "sizes": sizes}).select(
        floor_in(F.col("steps"), F.col("age_days")).alias("response_availability"),
        floor_in(F.col("sizes"), F.col("new_device_count")).alias("cohort_size"), "error")
    seen = placed.groupBy("response_availability", "cohort_size").agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg(F.abs("error")).alias("observed_error"))
    return cells.join(seen, ["response_availability", "cohort_size"], "left").select(
        "response_availability", "cohort_size", F.coalesce("forecasts", F.lit(0)).cast("long").alias("forecasts"),
        "observed_error", F.coalesce("observed_error", "d100").alias("d100"))
