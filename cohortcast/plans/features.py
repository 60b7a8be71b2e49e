"""Account-level feature queries over accounts and the raw event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..operators import horizons as hz
from ..operators.accounts import account_cohorts as _account_cohorts
from ..operators.accounts import sample_accounts as _sample_accounts
from ..operators.events import valid_payment_rows, withdrawal_pairs
from ..sources.tables import read_table


def main_accounts(spark, data_dir, start=config.COHORT_START, end=config.COHORT_END, extra=()) -> DataFrame:
    return _account_cohorts(read_table(spark, data_dir, "accounts"), start, end, extra=extra)


def events(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "game_events")


def account_cohorts(spark, data_dir):
    return main_accounts(spark, data_dir)


def sample_accounts(spark, data_dir, n=1000, seed="42"):
    return _sample_accounts(main_accounts(spark, data_dir), n, seed)


def valid_payments(spark, data_dir):
    return valid_payment_rows(events(spark, data_dir))


def withdrawal_matching(spark, data_dir):
    return withdrawal_pairs(events(spark, data_dir)).drop("apply_gross")


def _features(spark, data_dir, families):
    return hz.user_features(main_accounts(spark, data_dir), events(spark, data_dir), families)


def payment_horizons(spark, data_dir):
    return _features(spark, data_dir, {"p": config.DAY_HORIZONS})


def early_payment_hours(spark, data_dir):
    return _features(spark, data_dir, {"ph": config.EARLY_PAYMENT_HOURS}).drop("cohort_date")


def payment_counts(spark, data_dir):
    return _features(spark, data_dir, {"cp": config.PAYMENT_COUNT_DAYS}).drop("cohort_date")


def withdrawal_horizons(spark, data_dir):
    return _features(spark, data_dir, {"w": config.WITHDRAW_HORIZONS}).drop("cohort_date")


def ad_revenue_horizons(spark, data_dir):
    return _features(spark, data_dir, {"ad": config.DAY_HORIZONS}).drop("cohort_date")


def currency_status(spark, data_dir):
    df = _features(spark, data_dir, {"cur": config.CURRENCY_DAYS})
    order = [f"{c}_status_d{k}" for c in ("coin", "bonus", "money") for k in config.CURRENCY_DAYS]
    return df.select("account_id", *order)


def distinct_games_played(spark, data_dir):
    return hz.distinct_games(main_accounts(spark, data_dir), events(spark, data_dir))


def revenue_features(spark, data_dir) -> DataFrame:
    """All enabled features (payments, early hours, counts, withdrawals, ads) plus net revenue."""
    df = _features(spark, data_dir, hz.ALL_FAMILIES)
    return df.withColumns(hz.net_columns(df))


def net_revenue_horizons(spark, data_dir):
    """net{k}: payments and ad revenue minus capped withdrawals, summed as one signed amount per horizon."""
    return _features(spark, data_dir, {"net": config.NET_HORIZONS})


def daily_payment_increments(spark, data_dir):
    df = _features(spark, data_dir, {"p": tuple(range(1, 8))})
    return df.select("account_id", *[c.alias(n) for n, c in hz.daily_increments().items()])


def net_increment_7_28(spark, data_dir):
    df = _features(spark, data_dir, {"p": (7, 28), "w": (7, 28), "ad": (7, 28)})
    df = df.withColumns(hz.net_columns(df, (7, 28)))
    return hz.net_increment(df).select("account_id", "cohort_date", "net7", "net28", "increment", "relative_increment")


# ---------------------------------------------------------------------------
# Plain-SQL definitions (DuckDB dialect).  Ages are written as interval comparisons on
# the raw timestamps, independently of the Spark plan's elapsed-unit arithmetic.
# ---------------------------------------------------------------------------

_AMOUNT = ("CASE WHEN regexp_full_match(trim(net_amount), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
           "THEN CAST(trim(net_amount) AS DOUBLE) END")

def _earliest(cols, select, where):
    """SQL for the earliest received copy per event_uuid, ties by ``cols`` (nulls first)."""
    order = ", ".join(f"{c} NULLS FIRST" for c in cols)
    return (f"SELECT {select} FROM (SELECT *, row_number() OVER (PARTITION BY event_uuid ORDER BY received_time, "
            f"{order}) AS _rn FROM game_events WHERE {where}) WHERE _rn = 1")


_BASE_CTES = f"""acc AS (
  SELECT account_id, register_time, CAST(register_time + INTERVAL 8 HOUR AS DATE) AS cohort_date,
         media_source, campaign_id
  FROM accounts
  WHERE bundle_id = '{config.MAIN_APP_ID}' AND register_time IS NOT NULL
    AND CAST(register_time + INTERVAL 8 HOUR AS DATE) BETWEEN DATE '{config.COHORT_START}' AND DATE '{config.COHORT_END}'
),
pay AS (
  {_earliest(["account_id", "event_time", "event_date", "net_amount"],
             f"event_uuid, account_id, event_time, event_date, {_AMOUNT} AS amount",
             "event_name = 'order_pay' AND event_date IS NOT NULL AND coalesce(is_true, true)")}
),
apps AS (
  {_earliest(["account_id", "withdraw_id", "event_time", "amount", "withdraw_fee"],
             "event_uuid, account_id, withdraw_id, event_time, amount, withdraw_fee",
             "event_name = 'withdraw_apply' AND event_date IS NOT NULL")}
),
wins AS (
  {_earliest(["account_id", "withdraw_id", "event_time", "amount", "withdraw_fee"],
             "event_uuid, account_id, withdraw_id, event_time, amount, withdraw_fee",
             "event_name = 'withdraw_success' AND event_date IS NOT NULL")}
),
pairs AS (
  SELECT a.event_uuid AS apply_uuid, s.event_uuid AS success_uuid, a.account_id, a.withdraw_id,
         a.event_time AS apply_time, a.amount - a.withdraw_fee AS apply_net,
         s.event_time AS success_time, s.amount - s.withdraw_fee AS success_net, s.amount AS success_gross,
         a.amount AS apply_gross
  FROM apps a LEFT JOIN wins s ON a.withdraw_id = s.withdraw_id
),
ads AS (
  {_earliest(["account_id", "event_time", "revenue"], "event_uuid, account_id, event_time, revenue",
             "event_name = 'ad_done' AND event_date IS NOT NULL")}
)"""


def _sum_by(table, ts, value, horizons, prefix, unit="DAY", extra=""):
    cols = ",\n    ".join(
        f"coalesce(sum(CASE WHEN x.{ts} < a.register_time + INTERVAL {k + 1} {unit} {extra}THEN coalesce(x.{value}, 0) END), 0)"
        f" AS {prefix}{k}" for k in horizons)
    return cols


def _family_cte(name, table, ts, value, horizons, prefix, unit="DAY", extra="", where=""):
    return f"""{name} AS (
  SELECT a.account_id,
    {_sum_by(table, ts, value, horizons, prefix, unit, extra)}
  FROM acc a LEFT JOIN {table} x ON x.account_id = a.account_id AND x.{ts} > a.register_time {where}
  GROUP BY a.account_id
)"""


_P = _family_cte("pf", "pay", "event_time", "amount", config.DAY_HORIZONS, "p")
_W = _family_cte("wf", "pairs", "success_time", "success_gross", config.WITHDRAW_HORIZONS, "w",
                 where=f"AND x.success_uuid IS NOT NULL AND x.success_time < a.register_time + INTERVAL {config.WITHDRAW_CAP_DAYS} DAY")
_AD = _family_cte("af", "ads", "event_time", "revenue", config.DAY_HORIZONS, "ad")

ACCOUNT_COHORTS_SQL = f"WITH {_BASE_CTES}\nSELECT account_id, register_time, cohort_date, media_source, campaign_id FROM acc"

SAMPLE_ACCOUNTS_SQL = f"""WITH {_BASE_CTES}
SELECT account_id, cohort_date FROM acc ORDER BY md5(account_id || '42'), account_id LIMIT 1000"""

VALID_PAYMENTS_SQL = f"WITH {_BASE_CTES}\nSELECT event_uuid, account_id, event_time, event_date, amount FROM pay"

WITHDRAWAL_MATCHING_SQL = f"""WITH {_BASE_CTES}
SELECT apply_uuid, success_uuid, account_id, withdraw_id, apply_time, apply_net, success_time, success_net, success_gross
FROM pairs"""

PAYMENT_HORIZONS_SQL = f"""WITH {_BASE_CTES},
{_P}
SELECT a.account_id, a.cohort_date, {", ".join(f"p{k}" for k in config.DAY_HORIZONS)}
FROM acc a JOIN pf USING (account_id)"""

EARLY_PAYMENT_HOURS_SQL = f"""WITH {_BASE_CTES},
{_family_cte("hf", "pay", "event_time", "amount", config.EARLY_PAYMENT_HOURS, "ph", unit="HOUR")}
SELECT account_id, ph1, ph6 FROM hf"""

PAYMENT_COUNTS_SQL = f"""WITH {_BASE_CTES}
SELECT a.account_id, """ + ", ".join(
    f"count(CASE WHEN x.event_time < a.register_time + INTERVAL {k + 1} DAY THEN 1 END) AS cp{k}"
    for k in config.PAYMENT_COUNT_DAYS) + """
FROM acc a LEFT JOIN pay x ON x.account_id = a.account_id AND x.event_time > a.register_time
GROUP BY a.account_id"""

WITHDRAWAL_HORIZONS_SQL = f"""WITH {_BASE_CTES},
{_W}
SELECT account_id, {", ".join(f"w{k}" for k in config.WITHDRAW_HORIZONS)} FROM wf"""

AD_REVENUE_HORIZONS_SQL = f"""WITH {_BASE_CTES},
{_AD}
SELECT account_id, {", ".join(f"ad{k}" for k in config.DAY_HORIZONS)} FROM af"""

_NET = ", ".join(f"pf.p{k} - wf.w{k} + af.ad{k} AS net{k}" for k in config.NET_HORIZONS)

NET_REVENUE_HORIZONS_SQL = f"""WITH {_BASE_CTES},
{_P},
{_W},
{_AD}
SELECT a.account_id, a.cohort_date, {_NET}
FROM acc a JOIN pf USING (account_id) JOIN wf USING (account_id) JOIN af USING (account_id)"""

DAILY_PAYMENT_INCREMENTS_SQL = f"""WITH {_BASE_CTES},
{_P}
SELECT account_id, """ + ", ".join(f"p{k} - p{k - 1} AS p{k}_diff" for k in range(2, 8)) + " FROM pf"

NET_INCREMENT_7_28_SQL = f"""WITH {_BASE_CTES},
{_P},
{_W},
{_AD},
n AS (
  SELECT a.account_id, a.cohort_date, pf.p7 - wf.w7 + af.ad7 AS net7, pf.p28 - wf.w28 + af.ad28 AS net28
  FROM acc a JOIN pf USING (account_id) JOIN wf USING (account_id) JOIN af USING (account_id)
)
SELECT account_id, cohort_date, net7, net28, net28 - net7 AS increment,
       CASE WHEN net7 <> 0 THEN (net28 - net7) / net7 END AS relative_increment
FROM n"""

DISTINCT_GAMES_PLAYED_SQL = f"""WITH {_BASE_CTES},
g AS (
  SELECT * FROM ({_earliest(["account_id", "event_time", "game_id"], "event_uuid, account_id, event_time, game_id",
                            "event_name = 'game_start' AND event_date IS NOT NULL")})
  WHERE game_id IS NOT NULL
)
SELECT a.account_id, """ + ", ".join(
    f"count(DISTINCT CASE WHEN g.event_time < a.register_time + INTERVAL {k + 1} DAY THEN g.game_id END) AS games_played_d{k}"
    for k in config.GAME_DAYS) + """,
  count(DISTINCT CASE WHEN g.event_time < a.register_time + INTERVAL 2 HOUR THEN g.game_id END) AS games_played_h1
FROM acc a LEFT JOIN g ON g.account_id = a.account_id AND g.event_time > a.register_time
  AND g.event_time < a.register_time + INTERVAL 31 DAY
GROUP BY a.account_id"""

CURRENCY_STATUS_SQL = f"""WITH {_BASE_CTES},
c AS (
  {_earliest(["account_id", "event_time", "coin_change", "bonus_change", "money_change"],
             "event_uuid, account_id, event_time, coin_change, bonus_change, money_change",
             "event_name = 'currency_change' AND event_date IS NOT NULL")}
)
SELECT a.account_id, """ + ", ".join(
    f"coalesce(sum(CASE WHEN c.event_time < a.register_time + INTERVAL {k * 1440 + 1} MINUTE THEN coalesce(c.{col}_change, 0) END), 0)"
    f" AS {col}_status_d{k}" for col in ("coin", "bonus", "money") for k in config.CURRENCY_DAYS) + """
FROM acc a LEFT JOIN c ON c.account_id = a.account_id AND c.event_time > a.register_time
GROUP BY a.account_id"""
