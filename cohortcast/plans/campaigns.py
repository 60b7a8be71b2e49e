"""Campaign queries: forecasts from accounts' behaviour, revenue outlook, attribution checks and retention."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..operators import campaigns as cp
from ..operators import forecast as fc
from ..operators import horizons as hz
from ..operators.events import earliest_copies
from ..sources.events import split_valid
from ..sources.tables import read_table
from .cohorts import media_cost
from .events import INGEST_GAME_EVENTS_SQL
from .features import ACCOUNT_COHORTS_SQL, events, main_accounts
from .forecasting import clean_roi
from .modeling import SCORING_FAMILIES, stored_bank

CAMPAIGN_AGES = (8, 42)


def campaign_ltv_forecast(spark, data_dir, as_of=config.AS_OF, ages=CAMPAIGN_AGES) -> DataFrame:
    """Revenue and ROAS of young campaign cohorts at days 56, 100 and 133, from the stored account models."""
    youngest, oldest = (as_of - _dt.timedelta(days=a) for a in ages)
    accounts = main_accounts(spark, data_dir, oldest, youngest).where("media_source is not null and campaign_id is not null")
    families = {name: h for name, h in SCORING_FAMILIES.items() if name != "net"}
    features = hz.user_features(accounts, events(spark, data_dir), families, extra=("media_source", "campaign_id"))
    return cp.campaign_forecast(features, stored_bank(spark, data_dir, "user"), media_cost(spark, data_dir), as_of)


def run_campaign_forecast(spark, data_dir, out_path: str, as_of=config.AS_OF) -> None:
    """Write the campaign forecast of ``as_of``; a rerun replaces that date only."""
    (campaign_ltv_forecast(spark, data_dir, as_of).withColumn("as_of", F.lit(as_of)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("as_of").parquet(out_path))


def revenue_outlook(spark, data_dir, as_of=config.AS_OF) -> DataFrame:
    """Revenue still to come from recent cohorts over the next 13 weeks, per ad network."""
    return cp.revenue_outlook(fc.forecast_frame(clean_roi(spark, data_dir), as_of), as_of)


def attribution_reconciliation(spark, data_dir) -> DataFrame:
    """Accounts claimed by the ad networks' feed against the accounts' own attribution."""
    return cp.attribution_reconciliation(media_cost(spark, data_dir), read_table(spark, data_dir, "accounts"))


def cohort_retention(spark, data_dir, as_of=config.AS_OF) -> DataFrame:
    """Share of accounts active 1 to 28 days after registration, per cohort date and ad network."""
    valid, _ = split_valid(events(spark, data_dir))
    once = earliest_copies(valid, ["event_uuid", "account_id", "event_name", "event_time", "event_date"])
    return cp.cohort_retention(main_accounts(spark, data_dir), once, as_of)


# ---------------------------------------------------------------------------
# Plain-SQL definitions (DuckDB dialect).
# ---------------------------------------------------------------------------

ATTRIBUTION_RECONCILIATION_SQL = """WITH own AS (
  SELECT account_id, CAST(register_time + INTERVAL 8 HOUR AS DATE) AS cohort_date, media_source, campaign_id FROM accounts
),
feed AS (
  SELECT CAST(strptime(CAST(stat_date AS VARCHAR), '%Y%m%d') AS DATE) AS cohort_date, media_source, campaign_id, user_ids
  FROM media_cost WHERE try_strptime(CAST(stat_date AS VARCHAR), '%Y%m%d') IS NOT NULL
),
ids AS (
  SELECT DISTINCT cohort_date, media_source, campaign_id, trim(id) AS account_id
  FROM feed, unnest(string_split(coalesce(user_ids, ''), ',')) AS u(id) WHERE trim(id) <> ''
),
rows AS (
  SELECT DISTINCT cohort_date, media_source, campaign_id, 0 AS listed, 0 AS matched, 0 AS held, 0 AS members FROM feed
  UNION ALL
  SELECT i.cohort_date, i.media_source, i.campaign_id, 1,
    CAST(coalesce(i.cohort_date = o.cohort_date AND i.media_source = o.media_source AND i.campaign_id = o.campaign_id, false) AS INTEGER),
    CAST(o.account_id IS NOT NULL AS INTEGER), 0
  FROM ids i LEFT JOIN own o USING (account_id)
  UNION ALL
  SELECT cohort_date, media_source, campaign_id, 0, 0, 0, 1 FROM own
  WHERE cohort_date IS NOT NULL AND media_source IS NOT NULL AND campaign_id IS NOT NULL
)
SELECT cohort_date, media_source, campaign_id, sum(listed) AS listed, sum(matched) AS matched, sum(held) - sum(matched) AS elsewhere,
       sum(listed) - sum(held) AS unknown, sum(members) - sum(matched) AS missing
FROM rows GROUP BY ALL"""

COHORT_RETENTION_SQL = f"""WITH e AS ({INGEST_GAME_EVENTS_SQL}),
a AS ({ACCOUNT_COHORTS_SQL}),
active AS (
  SELECT DISTINCT a.account_id, e.event_date - a.cohort_date AS day
  FROM a JOIN e ON e.account_id = a.account_id AND e.event_time > a.register_time
)
SELECT cohort_date, media_source, count(DISTINCT account_id) AS installs, {", ".join(
    f"CASE WHEN cohort_date + {k} <= DATE '{config.AS_OF}' THEN "
    f"count(DISTINCT account_id) FILTER (day = {k}) / count(DISTINCT account_id) END AS retention_{k}"
    for k in cp.RETENTION_DAYS)}
FROM a LEFT JOIN active USING (account_id) GROUP BY cohort_date, media_source"""
