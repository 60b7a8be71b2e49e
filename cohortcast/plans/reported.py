"""Queries over the reported-actuals export and past forecast reports."""

from __future__ import annotations

from .. import config
from ..operators import reported as rp
from ..sources.feeds import ingest_bi_export, ingest_cohort_roi, ingest_media_cost
from ..sources.tables import read_table


def actuals(spark, data_dir):
    return ingest_bi_export(read_table(spark, data_dir, "bi_export"))[0]


def bi_export_actuals(spark, data_dir):
    """The export with summary rows dropped and percentage cells parsed into rates."""
    return actuals(spark, data_dir)


def growth_multipliers(spark, data_dir):
    return rp.growth_multipliers(actuals(spark, data_dir))


def growth_summary(spark, data_dir, as_of=config.AS_OF):
    return rp.growth_summary(actuals(spark, data_dir), as_of)


def channel_profile(spark, data_dir, as_of=config.AS_OF):
    return rp.channel_profile(actuals(spark, data_dir), as_of)


def rolling_roas(spark, data_dir):
    return rp.rolling_roas(actuals(spark, data_dir))


def earliest_cohorts(spark, data_dir):
    return rp.earliest_cohorts(actuals(spark, data_dir))


def forecast_verification(spark, data_dir):
    return rp.forecast_verification(read_table(spark, data_dir, "forecast_history"), actuals(spark, data_dir))


def ols_trendline(spark, data_dir):
    return rp.ols_trendline(forecast_verification(spark, data_dir))


def regression_metrics(spark, data_dir):
    return rp.regression_metrics(forecast_verification(spark, data_dir))


def feed_date_coverage(spark, data_dir):
    return rp.feed_date_coverage({
        "media_cost": ingest_media_cost(read_table(spark, data_dir, "media_cost"))[0],
        "cohort_roi": ingest_cohort_roi(read_table(spark, data_dir, "cohort_roi"))[0],
        "bi_export": actuals(spark, data_dir),
    })


# ---------------------------------------------------------------------------
# Plain-SQL definitions (DuckDB dialect) over the raw export and report tables.
# ---------------------------------------------------------------------------

def _rate_sql(col: str) -> str:
    inner = f"regexp_replace(regexp_extract({col}, '[(（]([^)）]*)[)）]', 1), '[\\s%]', '', 'g')"
    return (f"CASE WHEN regexp_full_match({inner}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN CAST({inner} AS DOUBLE) / 100.0 END")


BI_CTE = "bi AS (\n  SELECT DISTINCT CAST(strptime(date_label, '%Y%m%d') AS DATE) AS cohort_date, channel, register_new, " + \
    ", ".join(f"{_rate_sql(f'recovery_{k}d')} AS rate_{k}" for k in config.BI_HORIZONS) + \
    "\n  FROM bi_export WHERE regexp_full_match(date_label, '[0-9]{8}') AND try_strptime(date_label, '%Y%m%d') IS NOT NULL\n)"

INGEST_BI_EXPORT_SQL = f"WITH {BI_CTE}\nSELECT * FROM bi"

GROWTH_MULTIPLIERS_SQL = f"""WITH {BI_CTE},
d AS (
  SELECT cohort_date, {", ".join(f"sum(rate_{k}) AS s_{k}" for k in (7, 14, 28, 90, 120))}
  FROM bi WHERE channel <> 'All' AND cohort_date > DATE '2023-07-31' AND cohort_date <= DATE '2023-10-07'
  GROUP BY cohort_date
),
m AS (
  SELECT {", ".join(f"avg(s_{k} / s_7) AS mult_{k}" for k in (7, 14, 28, 90, 120))}, count(*) AS dates
  FROM d WHERE s_7 IS NOT NULL AND s_7 <> 0
)
SELECT mult_7, mult_14, mult_28, mult_90, mult_120, (mult_90 - mult_28) / 55.0 AS daily_rate, dates FROM m"""

_G = "CASE WHEN rate_{a} <> 0 THEN (rate_28 - rate_{a}) / rate_{a} END"

GROWTH_SUMMARY_SQL = f"""WITH {BI_CTE},
g AS (
  SELECT {_G.format(a=7)} AS g7, {_G.format(a=14)} AS g14 FROM bi
  WHERE channel = 'All' AND date_diff('day', cohort_date, DATE '{config.AS_OF}') >= 28
)
SELECT 'average' AS statistic, avg(g7) AS growth_7_28, avg(g14) AS growth_14_28 FROM g
UNION ALL
SELECT 'median', median(g7), median(g14) FROM g"""

CHANNEL_PROFILE_SQL = f"""WITH {BI_CTE},
p AS (
  SELECT channel, avg(register_new) AS mean_register_new, avg({_G.format(a=7)}) AS mean_growth FROM bi
  WHERE channel <> 'All' AND date_diff('day', cohort_date, DATE '{config.AS_OF}') >= 28
  GROUP BY channel
)
SELECT channel, mean_register_new, mean_growth, mean_register_new / sum(mean_register_new) OVER () AS share FROM p"""

ROLLING_ROAS_SQL = f"""WITH {BI_CTE}
SELECT cohort_date, """ + ", ".join(
    f"CASE WHEN count(rate_{k}) OVER w = 14 THEN avg(rate_{k}) OVER w END AS avg_{k}" for k in (7, 14, 28)) + """
FROM bi WHERE channel = 'All'
WINDOW w AS (ORDER BY cohort_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)"""

EARLIEST_COHORTS_SQL = f"WITH {BI_CTE}\nSELECT * FROM bi WHERE channel = 'All' ORDER BY cohort_date LIMIT 10"

FORECAST_VERIFICATION_SQL = f"""WITH {BI_CTE},
v AS (
  SELECT f.report_date, f.date, f.pred_14, f.pred_28, b.rate_14 AS actual_14, b.rate_28 AS actual_28,
         b.rate_35 AS actual_35
  FROM forecast_history f
  JOIN bi b ON b.channel = 'All' AND CAST(strftime(b.cohort_date, '%Y%m%d') AS INTEGER) = f.date
)
SELECT report_date, date, pred_14, pred_28, actual_14, actual_28, actual_35,
  actual_14 = actual_28 AS immature_14, actual_28 = actual_35 AS immature_28,
  CASE WHEN actual_14 = actual_28 THEN pred_14 ELSE actual_14 END AS effective_14,
  CASE WHEN actual_28 = actual_35 THEN pred_28 ELSE actual_28 END AS effective_28
FROM v"""

REGRESSION_METRICS_SQL = f"""WITH v AS ({FORECAST_VERIFICATION_SQL}),
s AS (SELECT * , avg(actual_28) OVER (PARTITION BY report_date) AS m FROM v
      WHERE pred_28 IS NOT NULL AND actual_28 IS NOT NULL),
g AS (
  SELECT report_date, count(*) AS n, avg(abs(actual_28 - pred_28)) AS mae,
         sum((actual_28 - pred_28) ^ 2) AS sse, sum((actual_28 - m) ^ 2) AS sst, avg(abs(actual_28 - m)) AS d
  FROM s GROUP BY report_date
)
SELECT report_date, n, mae, CASE WHEN sst <> 0 THEN 1 - sse / sst END AS r2,
       CASE WHEN d <> 0 THEN (d - mae) / d END AS rel_mae
FROM g"""

OLS_TRENDLINE_SQL = f"""WITH v AS ({FORECAST_VERIFICATION_SQL}),
g AS (
  SELECT report_date, count(*) AS n, regr_slope(actual_28, pred_28) AS slope,
         regr_intercept(actual_28, pred_28) AS intercept, regr_r2(actual_28, pred_28) AS r2,
         var_pop(pred_28) AS vx
  FROM v WHERE pred_28 IS NOT NULL AND actual_28 IS NOT NULL GROUP BY report_date
)
SELECT report_date, n, CASE WHEN vx <> 0 THEN slope END AS slope, CASE WHEN vx <> 0 THEN intercept END AS intercept,
       CASE WHEN vx <> 0 THEN r2 END AS r2
FROM g WHERE n >= 2"""
