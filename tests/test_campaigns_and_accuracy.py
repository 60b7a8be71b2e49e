"""Forecast accuracy, campaign forecasts, outlook, attribution and retention, against SQL and worked rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortcast import config
from cohortcast.operators import accuracy, campaigns
from cohortcast.plans import accuracy as pac
from cohortcast.plans import campaigns as pca
from cohortcast.plans import modeling as pmd
from cohortcast.sources.tables import read_table

from .compare import assert_matches_sql

QUERIES = [
    (pac.forecast_error_by_horizon, pac.FORECAST_ERROR_BY_HORIZON_SQL, ("horizon", "age_days")),
    (pac.recalibrate_error_grid, pac.RECALIBRATE_ERROR_GRID_SQL, ("response_availability", "cohort_size")),
    (pca.attribution_reconciliation, pca.ATTRIBUTION_RECONCILIATION_SQL, campaigns.CAMPAIGN),
    (pca.cohort_retention, pca.COHORT_RETENTION_SQL, ("cohort_date", "media_source")),
]


@pytest.mark.parametrize("query,sql,key", QUERIES, ids=[q.__name__ for q, _, _ in QUERIES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_query_equals_its_sql(spark, request, tables, query, sql, key):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, folder), folder, sql, key)


def test_forecasts_are_judged_only_ahead_of_the_report_and_once_mature(spark):
    days = (14, 28, 56)
    archive = spark.createDataFrame(
        [(dt.date(2024, 1, 15), 20240101, "net", "c", 9.0, 1.5, 2.0)] * 2 + [(dt.date(2024, 1, 15), 20240231, "net", "c", 1.0, 1.0, 1.0)],
        "report_date date, date int, media_source string, campaign_id string, pred_14 double, pred_28 double, pred_56 double")
    actuals = spark.createDataFrame([(dt.date(2024, 1, 1), "net", "c", k, -1.0) for k in days],
                                    "cohort_date date, media_source string, campaign_id string, day int, roas double")
    rows = accuracy.forecast_errors(archive, actuals, dt.date(2024, 2, 4), days).collect()
    assert [(r["horizon"], r["age_days"], r["error"]) for r in rows] == [(28, 14, 2.5)]


def test_recalibrated_grid_is_read_by_the_forecast_and_replaced(spark, sf001, tmp_path):
    for _ in range(2):
        pac.run_grid_recalibration(spark, sf001, str(tmp_path))
    grid = read_table(spark, str(tmp_path), "roas_error_grid")
    assert grid.count() == read_table(spark, sf001, "roas_error_grid").count()
    assert grid.where("d100 is null").count() == 0


def test_outlook_weeks_add_up_to_the_rise_of_the_curve(spark):
    # a straight curve: ROAS 0.01 per day
    knots = {(f"pred_{d}" if d <= 42 else f"tail_{d}"): F.lit(d / 100) for d in (7, *config.PAYBACK_KNOTS)}
    frame = spark.createDataFrame([("net", 10, 200.0), ("net", 42, 100.0), ("net", 20, None), ("net", 20, float("nan"))],
                                  "media_source string, age_days int, cost double").withColumns(knots)
    rows = campaigns.revenue_outlook(frame).orderBy("week").collect()
    assert [r["week"] for r in rows] == list(range(1, 14))
    assert all(r["cohorts"] == 2 and r["revenue"] == pytest.approx(300 * 0.07) for r in rows)
    assert rows[1]["week_start"] == dt.date(2024, 2, 11)


def test_campaign_forecast_sums_the_scores_of_its_accounts(spark, sf001):
    got = pca.campaign_ltv_forecast(spark, sf001).collect()
    scores = pmd.score_user_bank(spark, sf001).where("target_day = 56").join(
        read_table(spark, sf001, "accounts").select("account_id", "media_source", "campaign_id"), "account_id")
    want = {tuple(r)[:4]: r["s"] for r in scores.groupBy(*campaigns.CAMPAIGN, "available_day").agg(F.sum("pred").alias("s")).collect()}
    assert {r["available_day"] for r in got} >= {7, 28, 35}
    for r in got:
        age = (config.AS_OF - r["cohort_date"]).days
        assert r["available_day"] == (35 if age > 35 else min(age - 1, 28))
        assert r["revenue_56"] == pytest.approx(want[tuple(r)[:4]])


def test_comparison_series_has_three_rows_per_date(spark, sf001):
    rows = pmd.roas_comparison_series(spark, sf001).groupBy("cohort_date").agg(F.count_distinct("variable").alias("n")).collect()
    assert rows and {r["n"] for r in rows} == {3}
