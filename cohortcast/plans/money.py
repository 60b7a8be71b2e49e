"""Queries on what accounts bring in: sessions, cash per ad network, value as known day by day, country mix."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators import horizons as hz
from ..operators import money as mo
from ..session import scratch_path
from ..sources.events import tasks_for
from .cohorts import media_cost
from .events import INGEST_GAME_EVENTS_SQL, ingest_game_events
from .features import _AMOUNT, _BASE_CTES, NET_REVENUE_HORIZONS_SQL, events, main_accounts

FIRST_SNAPSHOT = dt.date(2023, 8, 8)
#: Cohorts older than this many days have a complete day-28 value.
COMPLETE_AFTER = 29


def player_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play sessions of every account, with length, games, payments and ad revenue."""
    return mo.player_sessions(ingest_game_events(spark, data_dir), tasks=tasks_for(events(spark, data_dir)))


def network_cash_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ad network's daily spend beside what its players brought in that day, with the running balance."""
    return mo.cash_ledger(ingest_game_events(spark, data_dir), main_accounts(spark, data_dir), media_cost(spark, data_dir))


def write_value_snapshots(spark: SparkSession, data_dir: str, path: str, first: dt.date, last: dt.date) -> None:
    """Write what young accounts were known to be worth on each run date, one partition per date.

    A rerun replaces the dates from ``first`` to ``last`` only.
    """
    accounts = main_accounts(spark, data_dir)
    hot = hz.event_hot_accounts(events(spark, data_dir), ["order_pay", "ad_done", "withdraw_apply"])
    changes = mo.value_changes(ingest_game_events(spark, data_dir), accounts, hot)
    (mo.value_snapshots(changes, accounts, first, last).repartition("run_date", F.pmod(F.hash("account_id"), F.lit(8)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path))


def account_value_snapshots(spark: SparkSession, data_dir: str, path: str | None = None, first: dt.date = FIRST_SNAPSHOT,
                            last: dt.date = config.AS_OF) -> DataFrame:
    """The stored snapshots of account values after a run for the dates from ``first`` to ``last``.

    ``path`` is the snapshot table; by default a new one under the session's checkpoint folder.
    """
    path = path or scratch_path(spark, "value-snapshots")
    write_value_snapshots(spark, data_dir, path, first, last)
    schema = "account_id string, age_days int, paid double, withdrawn double, ad_revenue double, net double, run_date date"
    return spark.read.schema(schema).parquet(path).select("run_date", "account_id", "age_days", "paid", "withdrawn", "ad_revenue", "net")


def country_adjusted_value(spark: SparkSession, data_dir: str, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Day-28 revenue per account of each ad network, as it is and with the country mix held equal."""
    complete = main_accounts(spark, data_dir, end=as_of - dt.timedelta(days=COMPLETE_AFTER + 1), extra=("country",))
    values = hz.user_features(complete, events(spark, data_dir), {"net": (28,)}, extra=("media_source", "country"))
    return mo.country_adjusted(values.withColumnRenamed("net28", "value"), complete.agg(F.count(F.lit(1))).scalar())


# ---------------------------------------------------------------------------
# Plain-SQL definitions (DuckDB dialect).
# ---------------------------------------------------------------------------

_CLEAN = f"""clean AS (
  SELECT *, CASE WHEN event_name = 'order_pay' AND coalesce(is_true, true) THEN {_AMOUNT} END AS pay,
         CASE WHEN event_name = 'ad_done' THEN revenue END AS ad
  FROM ({INGEST_GAME_EVENTS_SQL})
)"""

PLAYER_SESSIONS_SQL = f"""WITH {_CLEAN},
gaps AS (
  SELECT *, event_time - lag(event_time) OVER (PARTITION BY account_id ORDER BY event_time) AS gap
  FROM clean WHERE event_name <> 'withdraw_success'
),
numbered AS (
  SELECT *, count(*) FILTER (gap IS NULL OR gap > INTERVAL 30 MINUTE) OVER (PARTITION BY account_id ORDER BY event_time) AS session FROM gaps
)
SELECT account_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       count(DISTINCT game_id) FILTER (event_name = 'game_start') AS games, coalesce(sum(pay), 0) AS paid, coalesce(sum(ad), 0) AS ad_revenue
FROM numbered GROUP BY account_id, session"""

NETWORK_CASH_LEDGER_SQL = f"""WITH {_CLEAN}, {_BASE_CTES},
spent AS (
  SELECT media_source, CAST(try_strptime(CAST(stat_date AS VARCHAR), '%Y%m%d') AS DATE) AS date, sum(cost) AS spend
  FROM (SELECT DISTINCT * FROM media_cost) GROUP BY ALL
),
earned AS (
  SELECT a.media_source, e.event_date AS date, sum(pay) AS payments, sum(ad) AS ad_revenue,
         sum(amount) FILTER (event_name = 'withdraw_success') AS withdrawals
  FROM clean e JOIN acc a USING (account_id) GROUP BY ALL
),
days AS (
  SELECT n.media_source, CAST(d.date AS DATE) AS date, coalesce(spend, 0) AS spend, coalesce(payments, 0) AS payments,
         coalesce(withdrawals, 0) AS withdrawals, coalesce(ad_revenue, 0) AS ad_revenue
  FROM (SELECT DISTINCT media_source FROM spent WHERE date IS NOT NULL) n
  CROSS JOIN (SELECT unnest(generate_series(DATE '{config.COHORT_START}', DATE '{config.AS_OF}', INTERVAL 1 DAY)) AS date) d
  LEFT JOIN spent s ON s.media_source = n.media_source AND s.date = d.date
  LEFT JOIN earned e ON e.media_source = n.media_source AND e.date = d.date
),
running AS (SELECT *, sum(payments - withdrawals + ad_revenue - spend) OVER (PARTITION BY media_source ORDER BY date) AS balance FROM days)
SELECT *, min(balance) OVER (PARTITION BY media_source ORDER BY date) AS lowest_balance FROM running"""

ACCOUNT_VALUE_SNAPSHOTS_SQL = f"""WITH {_CLEAN}, {_BASE_CTES},
runs AS (
  SELECT CAST(r.run_date AS DATE) AS run_date, a.*, CAST(date_diff('day', cohort_date, r.run_date) AS INTEGER) AS age_days
  FROM acc a JOIN (SELECT unnest(generate_series(DATE '{FIRST_SNAPSHOT}', DATE '{config.AS_OF}', INTERVAL 1 DAY)) AS run_date) r
    ON date_diff('day', cohort_date, r.run_date) BETWEEN 7 AND 42
),
moved AS (
  SELECT account_id, event_time, received_time, coalesce(pay, 0) AS paid, 0 AS withdrawn, coalesce(ad, 0) AS ad_revenue
  FROM clean WHERE event_name IN ('order_pay', 'ad_done')
  UNION ALL
  SELECT a.account_id, s.event_time, greatest(a.received_time, s.received_time), 0, coalesce(s.amount, 0), 0
  FROM clean a JOIN clean s ON a.withdraw_id = s.withdraw_id AND a.event_name = 'withdraw_apply' AND s.event_name = 'withdraw_success'
),
valued AS (
  SELECT m.account_id, m.received_time, paid, ad_revenue,
         CASE WHEN event_time < register_time + INTERVAL 30 DAY THEN withdrawn ELSE 0 END AS withdrawn
  FROM moved m JOIN acc a ON a.account_id = m.account_id AND m.event_time > a.register_time
)
SELECT run_date, r.account_id, age_days, coalesce(sum(paid), 0) AS paid, coalesce(sum(withdrawn), 0) AS withdrawn,
       coalesce(sum(ad_revenue), 0) AS ad_revenue, coalesce(sum(paid - withdrawn + ad_revenue), 0) AS net
FROM runs r LEFT JOIN valued v ON v.account_id = r.account_id AND v.received_time < r.run_date
GROUP BY run_date, r.account_id, age_days"""

COUNTRY_ADJUSTED_VALUE_SQL = f"""WITH complete AS (
  SELECT f.net28 AS value, a.media_source, a.country FROM ({NET_REVENUE_HORIZONS_SQL}) f JOIN accounts a USING (account_id)
  WHERE date_diff('day', f.cohort_date, DATE '{config.AS_OF}') > {COMPLETE_AFTER}
),
cells AS (SELECT media_source, country, count(*) AS n, avg(value) AS mean FROM complete GROUP BY ALL),
weights AS (SELECT country, count(*) / (SELECT count(*) FROM complete) AS weight FROM complete GROUP BY ALL)
SELECT c.media_source, CAST(sum(n) AS BIGINT) AS accounts, sum(n * mean) / sum(n) AS mean_value, sum(mean * weight) / sum(weight) AS adjusted_value,
       sum(weight) AS covered_weight
FROM cells c JOIN weights w ON c.country IS NOT DISTINCT FROM w.country GROUP BY c.media_source"""
