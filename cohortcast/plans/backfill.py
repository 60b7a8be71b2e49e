"""Forecast history: the daily forecast rerun for every run date of a period, in one plan."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators import forecast as fc
from ..sources.reports import write_report, written_run_dates
from ..sources.tables import read_table
from .forecasting import clean_roi

BACKFILL_START = _dt.date(2024, 1, 8)
BACKFILL_END = config.AS_OF


def backfill_frame(roi: DataFrame, grid: DataFrame, start: _dt.date, end: _dt.date, keys=fc.SEGMENT) -> DataFrame:
    """Rows of the daily report for every run date in [start, end].

    Each feed row is repeated once per run date it can matter to (its cohort is
    7 to 95 days old then), and the run date joins the segment keys; the
    forecast then runs once over all run dates instead of once per date.
    """
    lo = F.greatest(F.lit(start), F.date_add(F.col("cohort_date"), config.HISTORY_AGES[0]))
    hi = F.least(F.lit(end), F.date_add(F.col("cohort_date"), config.HISTORY_AGES[1]))
    rep = roi.where(lo <= hi).withColumn("as_of", F.explode(F.sequence(lo, hi)))
    out = fc.daily_forecast(rep, grid, F.col("as_of"), keys=("as_of",) + tuple(keys))
    return out.select("as_of", "date", *[c for c in out.columns if c not in ("as_of", "date")])


def forecast_backfill(spark: SparkSession, data_dir: str, start=BACKFILL_START, end=BACKFILL_END) -> DataFrame:
    return backfill_frame(clean_roi(spark, data_dir), read_table(spark, data_dir, "roas_error_grid"), start, end)


def run_backfill(spark: SparkSession, data_dir: str, out_path: str, start=BACKFILL_START, end=BACKFILL_END) -> list:
    """Write one report folder per run date, computing only run dates without a folder yet.

    A stopped run resumes with the missing dates; the dates of one run are
    committed together by one job.  Returns the run dates written.
    """
    done = written_run_dates(spark, out_path)
    wanted = [start + _dt.timedelta(days=i) for i in range((end - start).days + 1)]
    missing = [d for d in wanted if d not in done]
    if not missing:
        return []
    frame = forecast_backfill(spark, data_dir, min(missing), max(missing))
    frame = frame.where(F.col("as_of").isin(missing))
    write_report(frame, out_path)
    return missing
