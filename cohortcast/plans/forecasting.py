"""Forecast queries over the ROAS feed and the day-100 error grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators import forecast as fc
from ..sources.feeds import ingest_cohort_roi
from ..sources.tables import read_table

KEYS = fc.SEGMENT


def clean_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_cohort_roi(read_table(spark, data_dir, "cohort_roi"))[0]


def cohort_roi_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ROAS feed after deduplication, date parsing and non-finite cleaning."""
    return clean_roi(spark, data_dir)


def cohort_maturity(spark, data_dir, as_of=config.AS_OF):
    return fc.cohort_maturity(clean_roi(spark, data_dir), as_of)


def response_availability(spark, data_dir, as_of=config.AS_OF):
    return fc.response_availability(clean_roi(spark, data_dir), as_of)


def roi_long(spark, data_dir, as_of=config.AS_OF):
    return fc.horizons_to_long(clean_roi(spark, data_dir), as_of)


def growth_factors(spark, data_dir, as_of=config.AS_OF):
    return fc.growth_factors(clean_roi(spark, data_dir), as_of)


def _frame(spark, data_dir, as_of):
    return fc.forecast_frame(clean_roi(spark, data_dir), as_of)


def chain_forecast(spark, data_dir, as_of=config.AS_OF):
    frame = _frame(spark, data_dir, as_of)
    return frame.select(*KEYS, "cohort_date", "availability", *[f"pred_{k}" for k in config.ROI_HORIZONS])


def tail_extrapolation(spark, data_dir, as_of=config.AS_OF):
    frame = _frame(spark, data_dir, as_of)
    return frame.select(*KEYS, "cohort_date", *[F.col(f"tail_{d}").alias(f"pred_{d}") for d in config.TAIL_DAYS])


def payback_observed(spark, data_dir, as_of=config.AS_OF):
    return _frame(spark, data_dir, as_of).select(*KEYS, "cohort_date", "payback_observed")


def payback_interpolated(spark, data_dir, as_of=config.AS_OF):
    return _frame(spark, data_dir, as_of).select(*KEYS, "cohort_date", "payback_interpolated")


def payback_extrapolated(spark, data_dir, as_of=config.AS_OF):
    return _frame(spark, data_dir, as_of).select(*KEYS, "cohort_date", "payback_extrapolated")


def payback_day(spark, data_dir, as_of=config.AS_OF):
    return _frame(spark, data_dir, as_of).select(*KEYS, "cohort_date", "pred_payback", "regime")


def size_bucket_error_lookup(spark, data_dir, as_of=config.AS_OF):
    roi = fc.with_age(clean_roi(spark, data_dir), as_of)
    young = roi.where(F.col("age_days").between(*config.FORECAST_AGES)) \
        .withColumn("availability", fc.availability_expr(F.col("age_days")))
    looked = fc.with_error_lookup(young, read_table(spark, data_dir, "roas_error_grid"))
    return looked.select(*KEYS, "cohort_date", "new_device_count", "availability", "size_bucket", "d100")


def _banded(spark, data_dir, as_of):
    return fc.with_error_bands(_frame(spark, data_dir, as_of), read_table(spark, data_dir, "roas_error_grid"))


def roas_error_band(spark, data_dir, as_of=config.AS_OF):
    return _banded(spark, data_dir, as_of).select(*KEYS, "cohort_date", "roas_d100_error")


def payback_window(spark, data_dir, as_of=config.AS_OF):
    return _banded(spark, data_dir, as_of).select(*KEYS, "cohort_date", "pb_window_error")


def daily_roas_forecast(spark, data_dir, as_of=config.AS_OF):
    """The daily report for ``as_of``; write it with ``sources.reports.write_report``."""
    return fc.daily_forecast(clean_roi(spark, data_dir), read_table(spark, data_dir, "roas_error_grid"), as_of)


def proportional_tail(spark, data_dir, as_of=config.AS_OF):
    from ..operators.reported import growth_multipliers
    from ..sources.feeds import ingest_bi_export
    mult = growth_multipliers(ingest_bi_export(read_table(spark, data_dir, "bi_export"))[0])
    rate = mult.select(F.try_divide(F.col("daily_rate"), F.col("mult_28"))).scalar()
    days = tuple(range(56, 148, 7)) + (100,)
    frame = fc.proportional_tail(_frame(spark, data_dir, as_of), rate, days)
    return frame.select(*KEYS, "cohort_date", *[F.col(f"prop_{d}").alias(f"pred_{d}") for d in days])


# ---------------------------------------------------------------------------
# Plain-SQL definitions (DuckDB dialect) for the forecast queries at as_of 2024-02-04.
# Written step by step as plain SQL so tests can compare it with the Spark plan.
# ---------------------------------------------------------------------------

def _roi_cte() -> str:
    rates = ",\n    ".join(
        f"CASE WHEN isnan(recycle_worths_{k}day_rate) OR isinf(recycle_worths_{k}day_rate) THEN NULL "
        f"ELSE recycle_worths_{k}day_rate END AS r_{k}" for k in config.ROI_HORIZONS)
    return f"""roi AS (
  SELECT CAST(try_strptime(date_str, '%Y-%m-%d') AS DATE) AS cohort_date,
    CAST(strftime(CAST(try_strptime(date_str, '%Y-%m-%d') AS DATE), '%Y%m%d') AS INTEGER) AS date,
    media_source, campaign_id, new_device_count, cost,
    {rates}
  FROM (SELECT DISTINCT * FROM cohort_roi)
  WHERE try_strptime(date_str, '%Y-%m-%d') IS NOT NULL
),
aged AS (
  SELECT *, CAST(date_diff('day', cohort_date, DATE '{config.AS_OF}') AS INTEGER) AS age_days FROM roi
)"""


def _growth_expr(f, t):
    return (f"avg(CASE WHEN age_days >= {t} AND r_{f} IS NOT NULL AND r_{t} IS NOT NULL AND r_{f} <> 0 "
            f"THEN (r_{t} - r_{f}) / r_{f} END)")


def _chain_sql() -> str:
    g = ",\n    ".join(f"{_growth_expr(f, t)} AS g_{f}_{t}" for f, t in config.GROWTH_PAIRS)
    ctes = [_roi_cte(), f"""gf AS (
  SELECT media_source, campaign_id,
    {g}
  FROM aged WHERE age_days BETWEEN {config.HISTORY_AGES[0]} AND {config.HISTORY_AGES[1]}
  GROUP BY media_source, campaign_id
)""", f"""step_7 AS (
  SELECT a.*, gf.* EXCLUDE (media_source, campaign_id),
    CASE WHEN age_days >= 35 THEN 35 WHEN age_days >= 28 THEN 28 WHEN age_days >= 21 THEN 21
         WHEN age_days >= 14 THEN 14 WHEN age_days >= 7 THEN 7 END AS availability,
    r_7 AS pred_7
  FROM aged a JOIN gf USING (media_source, campaign_id)
  WHERE age_days BETWEEN {config.FORECAST_AGES[0]} AND {config.FORECAST_AGES[1]}
)"""]
    prev = "step_7"
    for f, t in config.GROWTH_PAIRS:
        c = f"(pred_{f} * (1 + g_{f}_{t}))"
        ctes.append(f"""step_{t} AS (
  SELECT *, CASE WHEN availability >= {t} THEN r_{t}
                 WHEN {c} < r_{t} THEN {config.CHAIN_UPLIFT} * r_{t}
                 ELSE {c} END AS pred_{t}
  FROM {prev}
)""")
        prev = f"step_{t}"
    tails = ",\n    ".join(
        f"pred_90 + {config.TAIL_DAMPING} * ((pred_90 - pred_28) / {config.TAIL_SLOPE_SPAN}.0) * {d - config.TAIL_ORIGIN_DAY}"
        f" AS tail_{d}" for d in config.TAIL_DAYS)
    ctes.append(f"""tailed AS (
  SELECT *,
    {tails}
  FROM {prev}
)""")
    return "WITH " + ",\n".join(ctes)


def _knot(d):
    return f"pred_{d}" if d <= 42 else f"tail_{d}"


def _payback_sql() -> str:
    whens = []
    prev_d, prev_v = "0.0", "0.0"
    for d in config.PAYBACK_KNOTS:
        v = _knot(d)
        whens.append(f"WHEN {v} > 1 THEN round_even({prev_d} + (1 - {prev_v}) * ({d} - {prev_d}) / ({v} - {prev_v}), 0)")
        prev_d, prev_v = f"{d}.0", v
    interp = "CASE " + "\n      ".join(whens) + " END"
    anyk = " OR ".join(f"coalesce({_knot(d)} > 1, false)" for d in config.PAYBACK_KNOTS)
    extrap = (f"round_even({config.EXTRAPOLATION_ANCHOR_DAY} + (1 - tail_{config.EXTRAPOLATION_SOURCE_DAY}) / "
              f"{config.EXTRAPOLATION_WEEKLY_GAIN} * 7, 0)")
    observed = "LEAST(" + ", ".join(
        f"CASE WHEN {k} <= age_days AND r_{k} > 1 THEN {k} END" for k in config.ROI_HORIZONS) + ")"
    return _chain_sql() + f""",
paid AS (
  SELECT *,
    CAST({observed} AS INTEGER) AS payback_observed,
    CAST({interp} AS BIGINT) AS payback_interpolated,
    CAST({extrap} AS BIGINT) AS payback_extrapolated,
    CASE WHEN {anyk} THEN 'interpolated' ELSE 'extrapolated' END AS regime
  FROM tailed
),
chosen AS (
  SELECT *, CASE WHEN regime = 'interpolated' THEN payback_interpolated ELSE payback_extrapolated END AS pred_payback
  FROM paid
),
banded AS (
  SELECT c.*, b.size_bucket, g.d100,
    g.d100 * ({config.ERROR_BASE} + {config.ERROR_SLOPE} * c.tail_100)
      * CASE WHEN c.new_device_count < {config.SMALL_COHORT_DEVICES}
             THEN ({config.SMALL_COHORT_PIVOT} - c.new_device_count) / {config.SMALL_COHORT_DEVICES}.0 ELSE 1 END
      AS roas_d100_error
  FROM chosen c
  LEFT JOIN LATERAL (SELECT max(cohort_size) AS size_bucket FROM roas_error_grid
                     WHERE cohort_size <= c.new_device_count) b ON true
  LEFT JOIN (SELECT DISTINCT response_availability, cohort_size, d100 FROM roas_error_grid) g
    ON g.response_availability = c.availability AND g.cohort_size = b.size_bucket
),
final AS (
  SELECT *, CAST(round_even(roas_d100_error * {config.PAYBACK_WINDOW_FACTOR} * pred_payback, 0) AS DOUBLE) AS pb_window_error
  FROM banded
)
"""


_SEG = "media_source, campaign_id, cohort_date"

COHORT_MATURITY_SQL = f"WITH {_roi_cte()}\nSELECT media_source, campaign_id, cohort_date, age_days, " + ", ".join(
    f"age_days >= {k} AS mature_{k}" for k in config.ROI_HORIZONS) + " FROM aged"

RESPONSE_AVAILABILITY_SQL = f"""WITH {_roi_cte()}
SELECT media_source, campaign_id, cohort_date, age_days,
  CASE WHEN age_days >= 35 THEN 35 WHEN age_days >= 28 THEN 28 WHEN age_days >= 21 THEN 21
       WHEN age_days >= 14 THEN 14 WHEN age_days >= 7 THEN 7 END AS availability
FROM aged"""

HORIZONS_TO_LONG_SQL = f"WITH {_roi_cte()}\n" + "\nUNION ALL\n".join(
    f"SELECT media_source, campaign_id, cohort_date, {k} AS day, r_{k} AS rate, age_days >= {k} AS mature FROM aged"
    for k in config.ROI_HORIZONS)

GROWTH_FACTORS_SQL = f"WITH {_roi_cte()}\n" + "\nUNION ALL\n".join(
    f"""SELECT media_source, campaign_id, {f} AS from_day, {t} AS to_day, {_growth_expr(f, t)} AS growth,
  count(CASE WHEN age_days >= {t} AND r_{f} IS NOT NULL AND r_{t} IS NOT NULL AND r_{f} <> 0 THEN 1 END) AS cohorts
FROM aged WHERE age_days BETWEEN {config.HISTORY_AGES[0]} AND {config.HISTORY_AGES[1]}
GROUP BY media_source, campaign_id""" for f, t in config.GROWTH_PAIRS)

CHAIN_FORECAST_SQL = _chain_sql() + f"\nSELECT {_SEG}, availability, " + ", ".join(
    f"pred_{k}" for k in config.ROI_HORIZONS) + " FROM tailed"

TAIL_EXTRAPOLATION_SQL = _chain_sql() + f"\nSELECT {_SEG}, " + ", ".join(
    f"tail_{d} AS pred_{d}" for d in config.TAIL_DAYS) + " FROM tailed"

PAYBACK_OBSERVED_SQL = _payback_sql() + f"SELECT {_SEG}, payback_observed FROM final"
PAYBACK_INTERPOLATED_SQL = _payback_sql() + f"SELECT {_SEG}, payback_interpolated FROM final"
PAYBACK_EXTRAPOLATED_SQL = _payback_sql() + f"SELECT {_SEG}, payback_extrapolated FROM final"
PAYBACK_DAY_SQL = _payback_sql() + f"SELECT {_SEG}, pred_payback, regime FROM final"
SIZE_BUCKET_ERROR_LOOKUP_SQL = _payback_sql() + (
    f"SELECT {_SEG}, new_device_count, availability, CAST(size_bucket AS INTEGER) AS size_bucket, d100 FROM final")
ROAS_ERROR_BAND_SQL = _payback_sql() + f"SELECT {_SEG}, roas_d100_error FROM final"
PAYBACK_WINDOW_SQL = _payback_sql() + f"SELECT {_SEG}, pb_window_error FROM final"
DAILY_ROAS_FORECAST_SQL = _payback_sql() + "SELECT date, media_source, campaign_id, " + ", ".join(
    (f"pred_{k}" if k <= 42 else f"tail_{k} AS pred_{k}") for k in config.REPORT_HORIZONS) + \
    ", roas_d100_error, pred_payback, pb_window_error FROM final"
