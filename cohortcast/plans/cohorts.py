"""Cohort-level queries: cost feed totals, roll-ups, reconciliation, KPIs and quality audits."""

from __future__ import annotations

from pyspark.sql import functions as F

from .. import config
from ..operators import cohorts as co
from ..operators import horizons as hz
from ..operators import kpis as kp
from ..operators import quality as qa
from ..operators.events import valid_payment_rows, withdrawal_pairs
from ..sources.events import earliest_copy, split_valid
from ..sources.feeds import ingest_media_cost
from ..sources.tables import read_table
from .features import _AD, _BASE_CTES, _P, _W, _earliest, events, main_accounts

ROLLUP_FAMILIES = {"p": (7,), "w": (7,), "ad": (7,), "net": co.ROLLUP_NET}


def media_cost(spark, data_dir):
    return ingest_media_cost(read_table(spark, data_dir, "media_cost"))[0]


def media_cost_feed(spark, data_dir):
    """The cost feed after deduplication, date parsing and account-list parsing."""
    return media_cost(spark, data_dir)


def media_cost_daily(spark, data_dir):
    return co.media_cost_daily(media_cost(spark, data_dir))


def rollup_features(spark, data_dir):
    return hz.user_features(main_accounts(spark, data_dir), events(spark, data_dir), ROLLUP_FAMILIES)


def cohort_rollup(spark, data_dir):
    return co.cohort_rollup(rollup_features(spark, data_dir))


def cost_feed_reconciliation(spark, data_dir):
    return co.reconciliation(cohort_rollup(spark, data_dir), media_cost_daily(spark, data_dir))


def cohort_roas_from_events(spark, data_dir):
    rollup = cohort_rollup(spark, data_dir)
    return co.roas_from_events(co.reconciliation(rollup, media_cost_daily(spark, data_dir)), rollup)


def nonfinite_ratio_audit(spark, data_dir):
    return co.nonfinite_ratio_audit(cost_feed_reconciliation(spark, data_dir))


def comparison_series(spark, data_dir):
    rollup = cohort_rollup(spark, data_dir)
    return co.comparison_series(co.reconciliation(rollup, media_cost_daily(spark, data_dir)), rollup)


def install_weights(spark, data_dir):
    return co.install_weights(cohort_rollup(spark, data_dir))


def campaign_cohort_roas(spark, data_dir):
    accounts = main_accounts(spark, data_dir)
    f = hz.user_features(accounts, events(spark, data_dir), {"p": (7, 28), "w": (7, 28), "ad": (7, 28)})
    f = f.withColumns(hz.net_columns(f, (7, 28))).join(accounts.select("account_id", "media_source", "campaign_id"),
                                                      "account_id")
    return co.campaign_cohort_roas(f, media_cost(spark, data_dir))


def withdrawal_funnel(spark, data_dir):
    log = events(spark, data_dir)
    return co.withdrawal_funnel(withdrawal_pairs(log), main_accounts(spark, data_dir),
                                hz.event_hot_accounts(log, ["withdraw_apply"]))


def _increments(spark, data_dir):
    f = hz.user_features(main_accounts(spark, data_dir), events(spark, data_dir),
                         {"p": (7, 28), "w": (7, 28), "ad": (7, 28)})
    return hz.net_increment(f.withColumns(hz.net_columns(f, (7, 28))))


def monetization_kpis(spark, data_dir):
    return kp.monetization_kpis(_increments(spark, data_dir))


def early_payer_kpis(spark, data_dir):
    return kp.early_payer_kpis(_increments(spark, data_dir))


def increment_histogram(spark, data_dir):
    return kp.increment_histograms(_increments(spark, data_dir))


def top_spenders(spark, data_dir):
    f = hz.user_features(main_accounts(spark, data_dir), events(spark, data_dir), {"p": (28,)})
    return kp.top_spenders(f)


def counted_payments(spark, data_dir):
    """Valid payments of main accounts strictly after registration, with the cohort date."""
    log = events(spark, data_dir)
    return hz.aged(valid_payment_rows(log), main_accounts(spark, data_dir), ts="event_time",
                   hot=hz.event_hot_accounts(log, ["order_pay"]), extra=["cohort_date"])


def approx_distinct_payers(spark, data_dir):
    return kp.approx_distinct_payers(counted_payments(spark, data_dir))


def approx_p7_quantiles(spark, data_dir):
    f = hz.user_features(main_accounts(spark, data_dir), events(spark, data_dir), {"p": (7,)})
    return kp.approx_p7_quantiles(f)


def account_activity_summary(spark, data_dir):
    return qa.account_activity_summary(events(spark, data_dir))


def late_arrival_profile(spark, data_dir):
    valid, _ = split_valid(events(spark, data_dir))
    return qa.late_arrival_profile(earliest_copy(valid, "received_time"))


def event_quality_audit(spark, data_dir):
    return qa.event_quality_audit(events(spark, data_dir), read_table(spark, data_dir, "accounts"))


# ---------------------------------------------------------------------------
# Plain-SQL definitions (DuckDB dialect).
# ---------------------------------------------------------------------------


COST_CTE = """cost AS (
  SELECT CAST(strptime(CAST(stat_date AS VARCHAR), '%Y%m%d') AS DATE) AS cohort_date, media_source, campaign_id,
         cost, revenue_d7, withdraw_d7,
         list_filter(list_transform(string_split(coalesce(user_ids, ''), ','), lambda x: trim(x)), lambda x: x <> '') AS account_ids
  FROM (SELECT DISTINCT * FROM media_cost)
  WHERE try_strptime(CAST(stat_date AS VARCHAR), '%Y%m%d') IS NOT NULL
),
daily AS (
  SELECT cohort_date, coalesce(sum(cost), 0) AS cost, coalesce(sum(revenue_d7), 0) AS revenue_d7,
         coalesce(sum(withdraw_d7), 0) AS withdraw_d7, CAST(coalesce(sum(len(account_ids)), 0) AS BIGINT) AS api_installs
  FROM cost GROUP BY cohort_date
)"""

INGEST_MEDIA_COST_SQL = f"WITH {COST_CTE}\nSELECT *, CAST(len(account_ids) AS BIGINT) AS api_installs FROM cost"

MEDIA_COST_DAILY_SQL = f"WITH {COST_CTE}\nSELECT * FROM daily"

_ROLLUP_CTES = f"""{_BASE_CTES},
{_P},
{_W},
{_AD},
rollup AS (
  SELECT a.cohort_date, count(*) AS installs, sum(pf.p7) AS p7, sum(wf.w7) AS w7, sum(af.ad7) AS ad7,
    """ + ", ".join(f"sum(pf.p{k} - wf.w{k} + af.ad{k}) AS net{k}" for k in (7, 14, 28, 56, 100)) + f"""
  FROM acc a JOIN pf USING (account_id) JOIN wf USING (account_id) JOIN af USING (account_id)
  GROUP BY a.cohort_date
),
{COST_CTE},
recon AS (
  SELECT r.cohort_date, r.installs, d.api_installs, r.p7, d.cost, d.revenue_d7, d.withdraw_d7,
    CASE WHEN r.p7 <> 0 THEN (d.revenue_d7 - r.p7) / r.p7 END AS payment_increase,
    CASE WHEN r.installs <> 0 THEN (d.api_installs - r.installs) / r.installs END AS installs_difference,
    CASE WHEN d.revenue_d7 <> 0 THEN d.withdraw_d7 / d.revenue_d7 END AS withdrawn_ratio,
    CASE WHEN d.api_installs <> 0 THEN d.revenue_d7 / d.api_installs END - 1 AS rpi_increase
  FROM rollup r JOIN daily d USING (cohort_date)
)"""

COHORT_ROLLUP_SQL = f"WITH {_ROLLUP_CTES}\nSELECT * FROM rollup"

COST_FEED_RECONCILIATION_SQL = f"WITH {_ROLLUP_CTES}\nSELECT * FROM recon"

COHORT_ROAS_FROM_EVENTS_SQL = f"""WITH {_ROLLUP_CTES}
SELECT c.cohort_date, c.cost, """ + ", ".join(
    f"CASE WHEN c.cost <> 0 THEN r.net{k} / c.cost END AS roas_{k}" for k in (7, 14, 28, 56, 100)) + """,
  CASE WHEN c.cost <> 0 THEN r.p7 / c.cost END AS p7_roas, CASE WHEN c.cost <> 0 THEN r.ad7 / c.cost END AS ad7_roas,
  CASE WHEN c.cost <> 0 THEN c.withdraw_d7 / c.cost END AS withdraw_d7_roas
FROM recon c JOIN rollup r USING (cohort_date)"""

NONFINITE_RATIO_AUDIT_SQL = f"""WITH {_ROLLUP_CTES},
parts AS (
  SELECT cohort_date, 'payment_increase' AS ratio, revenue_d7 - p7 AS numerator, p7 AS denominator FROM recon
  UNION ALL SELECT cohort_date, 'installs_difference', CAST(api_installs - installs AS DOUBLE), CAST(installs AS DOUBLE) FROM recon
  UNION ALL SELECT cohort_date, 'withdrawn_ratio', withdraw_d7, revenue_d7 FROM recon
  UNION ALL SELECT cohort_date, 'rpi_increase', revenue_d7, CAST(api_installs AS DOUBLE) FROM recon
)
SELECT * FROM parts WHERE numerator IS NULL OR denominator IS NULL OR denominator = 0"""

COMPARISON_SERIES_SQL = f"""WITH {_ROLLUP_CTES},
j AS (SELECT c.*, r.w7 FROM recon c JOIN rollup r USING (cohort_date))
""" + "UNION ALL\n".join(
    f"SELECT cohort_date, '{v}' AS variable, CAST({v} AS DOUBLE) AS value FROM j\n"
    for v in ("installs", "api_installs", "p7", "revenue_d7", "w7", "withdraw_d7"))

INSTALL_WEIGHTS_SQL = f"WITH {_ROLLUP_CTES}\nSELECT cohort_date, installs, ln(1 + installs) AS weight FROM rollup"

CAMPAIGN_COHORT_ROAS_SQL = f"""WITH {_BASE_CTES},
{_P},
{_W},
{_AD},
{COST_CTE},
ev AS (
  SELECT a.cohort_date, a.media_source, a.campaign_id, count(*) AS installs,
         sum(pf.p7 - wf.w7 + af.ad7) AS net7, sum(pf.p28 - wf.w28 + af.ad28) AS net28
  FROM acc a JOIN pf USING (account_id) JOIN wf USING (account_id) JOIN af USING (account_id)
  WHERE a.campaign_id IS NOT NULL
  GROUP BY ALL
),
sp AS (SELECT cohort_date, media_source, campaign_id, sum(cost) AS cost FROM cost GROUP BY ALL)
SELECT e.cohort_date, e.media_source, e.campaign_id, e.installs, e.net7, e.net28, s.cost,
       CASE WHEN s.cost <> 0 THEN e.net7 / s.cost END AS roas_7, CASE WHEN s.cost <> 0 THEN e.net28 / s.cost END AS roas_28
FROM ev e JOIN sp s USING (cohort_date, media_source, campaign_id)"""

WITHDRAWAL_FUNNEL_SQL = f"""WITH {_BASE_CTES},
per_app AS (
  SELECT a.cohort_date, p.apply_uuid, max(p.apply_gross) AS apply_gross, count(p.success_uuid) AS successes,
         sum(epoch_us(p.success_time) - epoch_us(p.apply_time)) / 3600000000.0 AS hours
  FROM pairs p JOIN acc a USING (account_id)
  GROUP BY a.cohort_date, p.apply_uuid
)
SELECT cohort_date, count(*) AS applications, count(CASE WHEN successes > 0 THEN 1 END) AS succeeded,
       sum(apply_gross) AS applied_gross, CASE WHEN sum(successes) > 0 THEN sum(hours) / sum(successes) END AS mean_hours
FROM per_app GROUP BY cohort_date"""

_INC_CTES = f"""{_BASE_CTES},
{_P},
{_W},
{_AD},
inc AS (
  SELECT pf.p7, pf.p28, (pf.p28 - wf.w28 + af.ad28) - (pf.p7 - wf.w7 + af.ad7) AS increment,
    CASE WHEN (pf.p7 - wf.w7 + af.ad7) <> 0
         THEN ((pf.p28 - wf.w28 + af.ad28) - (pf.p7 - wf.w7 + af.ad7)) / (pf.p7 - wf.w7 + af.ad7) END AS relative_increment
  FROM acc a JOIN pf USING (account_id) JOIN wf USING (account_id) JOIN af USING (account_id)
)"""

MONETIZATION_KPIS_SQL = f"""WITH {_INC_CTES}
SELECT count(*) AS accounts, avg(increment) AS arpu, avg(CASE WHEN increment > 0 THEN 1.0 ELSE 0.0 END) AS payer_share,
       avg(CASE WHEN increment > 0 THEN increment END) AS arppu, avg(CASE WHEN p7 > 0 THEN increment END) AS early_payer_arpu
FROM inc"""

EARLY_PAYER_KPIS_SQL = f"""WITH {_INC_CTES}
SELECT count(CASE WHEN p7 > 0 THEN 1 END) AS early_payers,
       avg(CASE WHEN p7 > 0 THEN relative_increment END) AS mean_relative,
       avg(CASE WHEN p7 > 0 THEN CASE WHEN increment > 0 THEN 1.0 ELSE 0.0 END END) AS grow_share,
       avg(CASE WHEN p7 > 0 AND increment > 0 THEN relative_increment END) AS mean_relative_growers,
       CASE WHEN count(CASE WHEN p7 > 0 THEN 1 END) > 0
            THEN count(CASE WHEN increment > 0 THEN 1 END) / count(CASE WHEN p7 > 0 THEN 1 END) END AS growers_per_early_payer
FROM inc"""

TOP_SPENDERS_SQL = f"""WITH {_BASE_CTES},
{_P}
SELECT CAST(row_number() OVER (ORDER BY pf.p28 DESC, a.account_id) AS INTEGER) AS rank, a.account_id, a.cohort_date, pf.p28
FROM acc a JOIN pf USING (account_id)
ORDER BY pf.p28 DESC, a.account_id LIMIT 100"""

ACCOUNT_ACTIVITY_SUMMARY_SQL = f"""WITH e AS (
  {_earliest(["account_id", "event_name", "event_time"], "event_uuid, account_id, event_name, event_time",
             "event_date IS NOT NULL")}
)
SELECT account_id, count(*) AS events, """ + ", ".join(
    f"count(CASE WHEN event_name = '{n}' THEN 1 END) AS {n}" for n in config.EVENT_NAMES) + """,
  min(event_time) AS first_event, max(event_time) AS last_event
FROM e GROUP BY account_id"""

EVENT_QUALITY_AUDIT_SQL = f"""WITH j AS (
  SELECT e.*, a.register_time, a.account_id AS known FROM game_events e
  LEFT JOIN (SELECT DISTINCT account_id, register_time FROM accounts) a USING (account_id)
),
c AS (
  SELECT count(CASE WHEN event_date IS NULL THEN 1 END) AS null_event_date,
    count(CASE WHEN event_name IS NULL OR event_name NOT IN ({", ".join(f"'{n}'" for n in config.EVENT_NAMES)}) THEN 1 END)
      AS unknown_event_name,
    count(*) - count(DISTINCT event_uuid) AS repeated_uuid,
    count(CASE WHEN known IS NULL THEN 1 END) AS unknown_account,
    count(CASE WHEN event_time <= register_time THEN 1 END) AS not_after_registration,
    count(CASE WHEN event_name = 'order_pay' AND NOT coalesce(regexp_full_match(trim(net_amount),
      '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'), false) THEN 1 END) AS unparsable_amount
  FROM j
),
o AS (
  SELECT count(*) AS orphan_success FROM game_events s
  WHERE s.event_name = 'withdraw_success'
    AND NOT EXISTS (SELECT 1 FROM game_events a WHERE a.event_name = 'withdraw_apply' AND a.withdraw_id = s.withdraw_id)
)
SELECT 'null_event_date' AS defect, null_event_date AS rows FROM c
UNION ALL SELECT 'unknown_event_name', unknown_event_name FROM c
UNION ALL SELECT 'repeated_uuid', repeated_uuid FROM c
UNION ALL SELECT 'unknown_account', unknown_account FROM c
UNION ALL SELECT 'not_after_registration', not_after_registration FROM c
UNION ALL SELECT 'unparsable_amount', unparsable_amount FROM c
UNION ALL SELECT 'orphan_success', orphan_success FROM o"""
