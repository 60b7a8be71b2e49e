"""Level shifts, growth backtest, grid smoothing and account-bank accuracy."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortcast.operators.drift import best_cuts
from cohortcast.operators.reported import regression_metrics
from cohortcast.plans import accuracy, drift, forecasting, modeling
from cohortcast.plans.features import net_revenue_horizons
from cohortcast.sources.tables import read_table

from .compare import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_backtest_matches_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert_matches_sql(drift.growth_segment_backtest(spark, folder), folder, drift.GROWTH_SEGMENT_BACKTEST_SQL, ["level", "horizon"])


def cut_cost(values, starts):
    noise = np.mean(np.diff(values) ** 2) / 2
    runs = np.split(values, starts[1:])
    return sum(((r - r.mean()) ** 2).sum() for r in runs) + 2 * noise * np.log(len(values)) * len(runs)


def test_no_other_cut_costs_less():
    random = np.random.default_rng(3)
    for n in (14, 19, 25):
        for _ in range(20):
            values = random.normal(size=n) + np.where(np.arange(n) < n // 2, 0, random.choice([0, 2, 5]))
            cuts = [c for k in range(3) for c in itertools.combinations(range(7, n - 6), k) if k < 2 or c[1] - c[0] >= 7]
            starts = best_cuts(values)
            assert cut_cost(values, starts) == pytest.approx(min(cut_cost(values, [0, *c]) for c in cuts))
            assert best_cuts(values * 1000) == starts
    assert best_cuts(np.ones(40)) == [0] and best_cuts(np.arange(13.0)) == [0]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_levels_cover_every_rate(spark, folder, request):
    folder = request.getfixturevalue(folder)
    levels = drift.roas_level_shifts(spark, folder).toPandas().sort_values(["media_source", "campaign_id", "first_date"])
    rates = forecasting.clean_roi(spark, folder).where((F.col("cohort_date") <= "2024-01-28") & F.col("r_7").isNotNull())
    assert levels["cohorts"].sum() == rates.count()
    for _, runs in levels.groupby(["media_source", "campaign_id"]):
        assert np.isnan(runs["change"].iloc[0]) and np.allclose(runs["change"].iloc[1:], np.diff(runs["mean_roas"]))
        assert (runs["first_date"].iloc[1:].to_numpy() > runs["last_date"].iloc[:-1].to_numpy()).all()


def test_smoothed_grid_is_written_for_the_forecast(spark, sf001, tmp_path):
    grid = accuracy.monotone_error_grid(spark, sf001).toPandas()
    weight = grid["forecasts"] + 1
    assert len(grid) == read_table(spark, sf001, "roas_error_grid").count()
    assert np.isclose((weight * grid["smooth_d100"]).sum(), (weight * grid["d100"]).sum())
    accuracy.run_grid_recalibration(spark, sf001, str(tmp_path), smooth=True)
    written = read_table(spark, str(tmp_path), "roas_error_grid").toPandas()
    keys = ["response_availability", "cohort_size"]
    assert np.allclose(written.sort_values(keys)["d100"], grid.sort_values(keys)["smooth_d100"])


def test_bank_accuracy_equals_metrics_of_single_predictions(spark, sf001):
    """The same figures from every account's prediction, joined with its revenue, for a few models."""
    found = {(r.available_day, r.target_day): r for r in modeling.account_bank_accuracy(spark, sf001).collect()}
    assert len(found) == modeling.stored_bank(spark, sf001, "user").count()
    for x, y in ((7, 28), (14, 98)):
        scored = modeling.score_user_bank(spark, sf001).where((F.col("available_day") == x) & (F.col("target_day") == y))
        actual = net_revenue_horizons(spark, sf001).select("account_id", F.col(f"net{y}").alias("actual"))
        old = scored.where(F.datediff(F.lit("2024-02-04"), "cohort_date") > y + 1).join(actual, "account_id").persist()
        expected = regression_metrics(old, ("target_day",), "actual", "pred").first()
        rows, r = old.toPandas(), found[x, y]
        assert r.accounts == expected.n == len(rows)
        assert [r.mae, r.r2, r.rel_mae] == pytest.approx([expected.mae, expected.r2, expected.rel_mae])
        assert [r.mean_predicted, r.mean_actual] == pytest.approx([rows["pred"].mean(), rows["actual"].mean()])
        by_date = (rows["pred"] - rows["actual"]).groupby(rows["cohort_date"]).sum().abs().sum() / len(rows)
        assert r.cohort_mae == pytest.approx(by_date)
        assert abs(r.mean_predicted - r.mean_actual) <= r.cohort_mae + 1e-9 and r.cohort_mae <= r.mae + 1e-9
        old.unpersist()
