"""Queries that judge archived forecasts, and the job that rebuilds the day-100 error grid from them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from .. import config
from ..operators import accuracy as ac
from ..operators.isotonic import monotone_grid
from ..sources.tables import read_table, table_path
from .forecasting import clean_roi


def _errors(spark, data_dir, as_of, days=config.REPORT_HORIZONS) -> DataFrame:
    return ac.forecast_errors(read_table(spark, data_dir, "report_archive"), read_table(spark, data_dir, "roas_actuals"),
                              as_of, days)


def forecast_error_by_horizon(spark, data_dir, as_of=config.AS_OF) -> DataFrame:
    """How far archived daily forecasts missed the later actual ROAS, per horizon and cohort age."""
    return ac.error_by_horizon(_errors(spark, data_dir, as_of))


def recalibrate_error_grid(spark, data_dir, as_of=config.AS_OF) -> DataFrame:
    """The day-100 error grid, measured on archived forecasts where there are any."""
    return ac.recalibrated_grid(_errors(spark, data_dir, as_of, (100,)), clean_roi(spark, data_dir),
                                read_table(spark, data_dir, "roas_error_grid"))


def monotone_error_grid(spark, data_dir, as_of=config.AS_OF) -> DataFrame:
    """The measured grid, smoothed so that a larger or longer-observed cohort never gets a wider error band."""
    return monotone_grid(recalibrate_error_grid(spark, data_dir, as_of))


def run_grid_recalibration(spark, data_dir, out_dir: str, as_of=config.AS_OF, smooth: bool = False) -> None:
    """Write the new grid as table ``roas_error_grid`` of ``out_dir``, for the daily forecast to read.

    With ``smooth`` it is the monotone one.  A rerun replaces it.  ``out_dir`` is another folder than
    ``data_dir``, whose grid is an input.
    """
    grid = (monotone_error_grid(spark, data_dir, as_of).drop("d100").withColumnRenamed("smooth_d100", "d100") if smooth
            else recalibrate_error_grid(spark, data_dir, as_of))
    grid.select("response_availability", "cohort_size", "d100").coalesce(1).write.mode("overwrite").parquet(table_path(out_dir, "roas_error_grid"))


# ---------------------------------------------------------------------------
# Plain-SQL definitions (DuckDB dialect) at as_of 2024-02-04.
# ---------------------------------------------------------------------------

ERRORS_CTE = f"""preds AS (
  UNPIVOT (SELECT DISTINCT * EXCLUDE (roas_d100_error) FROM report_archive)
  ON {", ".join(f"pred_{k}" for k in config.REPORT_HORIZONS)} INTO NAME name VALUE pred
),
errors AS (
  SELECT a.cohort_date, a.media_source, a.campaign_id, a.day AS horizon,
         CAST(date_diff('day', a.cohort_date, p.report_date) AS INTEGER) AS age_days, (pred - roas) / abs(roas) AS error
  FROM preds p JOIN (SELECT DISTINCT * FROM roas_actuals) a
    ON a.cohort_date = CAST(try_strptime(CAST(p.date AS VARCHAR), '%Y%m%d') AS DATE) AND p.name = 'pred_' || a.day
   AND a.media_source = p.media_source AND a.campaign_id = p.campaign_id
  WHERE isfinite(pred) AND isfinite(roas) AND roas <> 0 AND a.cohort_date + a.day <= DATE '{config.AS_OF}'
    AND a.day > date_diff('day', a.cohort_date, p.report_date)
)"""

FORECAST_ERROR_BY_HORIZON_SQL = f"""WITH {ERRORS_CTE}
SELECT horizon, age_days, count(*) AS forecasts, avg(error) AS bias, avg(abs(error)) AS mean_abs_error,
       quantile_cont(abs(error), 0.9) AS p90_abs_error
FROM errors GROUP BY ALL"""

RECALIBRATE_ERROR_GRID_SQL = f"""WITH {ERRORS_CTE},
placed AS (
  SELECT (SELECT max(response_availability) FROM roas_error_grid WHERE response_availability <= age_days) AS response_availability,
         (SELECT max(cohort_size) FROM roas_error_grid WHERE cohort_size <= new_device_count) AS cohort_size, error
  FROM errors e JOIN (SELECT DISTINCT * FROM cohort_roi) r
    ON r.date_str = CAST(e.cohort_date AS VARCHAR) AND r.media_source = e.media_source AND r.campaign_id = e.campaign_id
  WHERE horizon = 100
)
SELECT g.response_availability, g.cohort_size, count(error) AS forecasts, avg(abs(error)) AS observed_error,
       coalesce(avg(abs(error)), any_value(d100)) AS d100
FROM roas_error_grid g LEFT JOIN placed USING (response_availability, cohort_size)
GROUP BY g.response_availability, g.cohort_size"""
