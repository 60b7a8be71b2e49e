"""Queries that warn of drift in the ROAS feed and try out growth learned at different levels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators import drift, growth
from .forecasting import clean_roi

#: Cohorts after this date have no complete day-7 ROAS yet.
LAST_COMPLETE = config.AS_OF - dt.timedelta(days=7)


def roas_level_shifts(spark: SparkSession, data_dir: str, last: dt.date = LAST_COMPLETE) -> DataFrame:
    """Levels of each campaign's day-7 ROAS, with the dates at which it moved from one to the next."""
    return drift.level_shifts(clean_roi(spark, data_dir).where(F.col("cohort_date") <= F.lit(last)))


def growth_segment_backtest(spark: SparkSession, data_dir: str, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Errors of ROAS forecasts whose growth was learned from all traffic, per network, per campaign and pooled."""
    return growth.growth_backtest(clean_roi(spark, data_dir), as_of)


# ---------------------------------------------------------------------------
# Plain-SQL definition (DuckDB dialect).
# ---------------------------------------------------------------------------

def _known(level: str, condition: str) -> str:
    growths = ", ".join(f"avg((h.r_{t} - h.r_{f}) / nullif(h.r_{f}, 0)) FILTER (h.cohort_date <= c.cohort_date + 7 - {t}) AS {level}_g_{t}, "
                        f"count((h.r_{t} - h.r_{f}) / nullif(h.r_{f}, 0)) FILTER (h.cohort_date <= c.cohort_date + 7 - {t}) AS {level}_n_{t}"
                        for f, t in config.GROWTH_PAIRS)
    return (f"{level}_growth AS (SELECT c.media_source, c.campaign_id, c.cohort_date, {growths} FROM roi c JOIN roi h "
            f"ON h.cohort_date >= c.cohort_date - 88 AND h.cohort_date <= c.cohort_date - 7{condition} GROUP BY ALL)")


def _grown(level: str, k: int) -> str:
    steps = [t for _, t in config.GROWTH_PAIRS if t <= k]
    if level == "pooled":
        return " * ".join(["r_7", *[f"(1 + (campaign_n_{t} * campaign_g_{t} + 10 * network_g_{t}) / (campaign_n_{t} + 10))" for t in steps]])
    return " * ".join(["r_7", *[f"(1 + {level}_g_{t})" for t in steps]])


_RATES = ", ".join(f"CASE WHEN isfinite(recycle_worths_{k}day_rate) THEN recycle_worths_{k}day_rate END AS r_{k}" for k in config.ROI_HORIZONS)
_JUDGED = "\nUNION ALL\n".join(
    f"SELECT {k} AS horizon, r_{k} AS roas, " + ", ".join(f"{_grown(level, k)} AS \"{level}\"" for level in ("all", "network", "campaign", "pooled"))
    + f" FROM known WHERE cohort_date + {k} <= DATE '{config.AS_OF}'" for k in (14, 28, 56, 90))

GROWTH_SEGMENT_BACKTEST_SQL = f"""WITH roi AS (
  SELECT DISTINCT media_source, campaign_id, CAST(try_strptime(date_str, '%Y-%m-%d') AS DATE) AS cohort_date, {_RATES}
  FROM cohort_roi WHERE try_strptime(date_str, '%Y-%m-%d') IS NOT NULL
),
{_known("all", "")},
{_known("network", " AND h.media_source = c.media_source")},
{_known("campaign", " AND h.media_source = c.media_source AND h.campaign_id = c.campaign_id")},
known AS (SELECT * FROM roi JOIN all_growth USING (media_source, campaign_id, cohort_date)
          JOIN network_growth USING (media_source, campaign_id, cohort_date) JOIN campaign_growth USING (media_source, campaign_id, cohort_date)),
judged AS ({_JUDGED}),
errors AS (
  SELECT level, horizon, (forecast - roas) / abs(roas) AS error
  FROM (UNPIVOT (SELECT * FROM judged WHERE roas <> 0 AND "all" + network + campaign + pooled IS NOT NULL)
        ON "all", network, campaign, pooled INTO NAME level VALUE forecast)
)
SELECT level, horizon, count(*) AS forecasts, avg(error) AS bias, avg(abs(error)) AS mean_abs_error FROM errors GROUP BY ALL"""
