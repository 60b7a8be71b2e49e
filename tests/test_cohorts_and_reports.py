"""Cohort, feed, KPI, quality and report queries against plain-SQL definitions."""

import pytest

from cohortcast.plans import cohorts as pc
from cohortcast.plans import reported as prp

from .compare import assert_matches_sql

CASES = [
    (pc.media_cost_feed, pc.INGEST_MEDIA_COST_SQL, ["cohort_date", "media_source", "campaign_id", "cost"]),
    (pc.media_cost_daily, pc.MEDIA_COST_DAILY_SQL, ["cohort_date"]),
    (pc.cohort_rollup, pc.COHORT_ROLLUP_SQL, ["cohort_date"]),
    (pc.cost_feed_reconciliation, pc.COST_FEED_RECONCILIATION_SQL, ["cohort_date"]),
    (pc.cohort_roas_from_events, pc.COHORT_ROAS_FROM_EVENTS_SQL, ["cohort_date"]),
    (pc.nonfinite_ratio_audit, pc.NONFINITE_RATIO_AUDIT_SQL, ["cohort_date", "ratio"]),
    (pc.comparison_series, pc.COMPARISON_SERIES_SQL, ["cohort_date", "variable"]),
    (pc.install_weights, pc.INSTALL_WEIGHTS_SQL, ["cohort_date"]),
    (pc.campaign_cohort_roas, pc.CAMPAIGN_COHORT_ROAS_SQL, ["cohort_date", "media_source", "campaign_id"]),
    (pc.withdrawal_funnel, pc.WITHDRAWAL_FUNNEL_SQL, ["cohort_date"]),
    (pc.monetization_kpis, pc.MONETIZATION_KPIS_SQL, ["accounts"]),
    (pc.early_payer_kpis, pc.EARLY_PAYER_KPIS_SQL, ["early_payers"]),
    (pc.top_spenders, pc.TOP_SPENDERS_SQL, ["rank"]),
    (pc.account_activity_summary, pc.ACCOUNT_ACTIVITY_SUMMARY_SQL, ["account_id"]),
    (pc.event_quality_audit, pc.EVENT_QUALITY_AUDIT_SQL, ["defect"]),
    (prp.bi_export_actuals, prp.INGEST_BI_EXPORT_SQL, ["cohort_date", "channel"]),
    (prp.growth_multipliers, prp.GROWTH_MULTIPLIERS_SQL, ["dates"]),
    (prp.growth_summary, prp.GROWTH_SUMMARY_SQL, ["statistic"]),
    (prp.channel_profile, prp.CHANNEL_PROFILE_SQL, ["channel"]),
    (prp.rolling_roas, prp.ROLLING_ROAS_SQL, ["cohort_date"]),
    (prp.earliest_cohorts, prp.EARLIEST_COHORTS_SQL, ["cohort_date"]),
    (prp.forecast_verification, prp.FORECAST_VERIFICATION_SQL, ["report_date", "date"]),
    (prp.ols_trendline, prp.OLS_TRENDLINE_SQL, ["report_date"]),
    (prp.regression_metrics, prp.REGRESSION_METRICS_SQL, ["report_date"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, fn, sql, key):
    d = request.getfixturevalue(folder)
    assert_matches_sql(fn(spark, d), d, sql, key, rel=1e-8, abs_=1e-7)


def test_rollup_sums_equal_account_sums(spark, sf001):
    rollup = pc.cohort_rollup(spark, sf001).agg({"p7": "sum", "installs": "sum"}).first()
    feats = pc.rollup_features(spark, sf001).agg({"p7": "sum", "account_id": "count"}).first()
    assert rollup["sum(installs)"] == feats["count(account_id)"]
    assert rollup["sum(p7)"] == pytest.approx(feats["sum(p7)"])


def test_channel_shares_sum_to_one(spark, sf001):
    total = prp.channel_profile(spark, sf001).agg({"share": "sum"}).first()[0]
    assert total == pytest.approx(1.0)


def test_histogram_counts_cover_selected_values(spark, sf001):
    h = pc.increment_histogram(spark, sf001)
    rows = h.collect()
    inc = [r for r in rows if r["histogram"] == "increment"]
    assert len(inc) in (0, 30)
    rel = [r for r in rows if r["histogram"] == "relative"]
    assert len(rel) in (0, 40)
    base = pc._increments(spark, sf001)
    from pyspark.sql import functions as F
    n_inc = base.where((F.abs("increment") > 0) & (F.abs("increment") < 50)).count()
    assert sum(r["count"] for r in inc) == n_inc


def test_approximate_queries_close_to_exact(spark, sf001):
    from pyspark.sql import functions as F
    approx = {r["cohort_date"]: r["payers_approx"] for r in pc.approx_distinct_payers(spark, sf001).collect()}
    exact = {r[0]: r[1] for r in pc.counted_payments(spark, sf001).groupBy("cohort_date")
             .agg(F.countDistinct("account_id")).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v
    q = pc.approx_p7_quantiles(spark, sf001).collect()
    assert all(r["p50"] <= r["p90"] for r in q)
