"""Robust regression, model banks, scoring laws, folds and scaling."""

import datetime as dt
import os
import tempfile
import threading
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortcast import config
from cohortcast.operators import horizons as hz
from cohortcast.operators import huber as hb
from cohortcast.operators import modeling as md
from cohortcast.operators import training as tr
from cohortcast.operators.reported import regression_metrics
from cohortcast.plans import modeling as pm
from cohortcast.session import stored
from cohortcast.sources.model_bank import bank_terms, read_bank, store_bank, terms_to_models, validate_bank


def _local_huber(x, y, w, alpha, eps, iters=20000):
    """Brute-force check: the same objective minimized by slow, safe majorize-minimize steps."""
    n, p = x.shape
    xt = np.c_[np.ones(n), x]
    theta = np.linalg.lstsq(xt, y, rcond=None)[0]
    sigma = max(np.mean(np.abs(y - xt @ theta)), 1e-6)
    pen = np.eye(p + 1) * alpha
    pen[0, 0] = 0
    for _ in range(iters):
        r = y - xt @ theta
        inl = np.abs(r) <= eps * sigma
        c = np.where(inl, 1.0, eps * sigma / np.maximum(np.abs(r), 1e-300))
        a = xt.T @ (xt * (w * c)[:, None]) + pen * sigma
        theta = np.linalg.solve(a, xt.T @ (w * c * y))
        r = y - xt @ theta
        inl = np.abs(r) <= eps * sigma
        sigma = np.sqrt((np.sum(w * inl * r * r) + eps * eps * sigma * sigma * np.sum(w * ~inl)) / np.sum(w))
    return hb.huber_objective(x, y, w, theta[0], theta[1:], sigma, alpha, eps)


def test_batched_huber_reaches_the_minimum(spark):
    rng = np.random.default_rng(7)
    rows, data = [], {}
    for m, (n, alpha, eps, weighted) in enumerate([(300, 0.05, 1.5, False), (250, 0.0, 1.35, True),
                                                   (200, 0.2, 2.0, False)]):
        x = rng.normal(size=(n, 3))
        y = 1.5 + x @ np.array([2.0, -1.0, 0.0]) + rng.normal(scale=0.3, size=n)
        y[: n // 8] += rng.normal(scale=15, size=n // 8)   # planted outliers
        w = rng.uniform(0.5, 2.0, n) if weighted else np.ones(n)
        data[m] = (x, y, w, alpha, eps)
        rows += [(m, [float(v) for v in x[i]], float(y[i]), float(w[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "model int, x array<double>, y double, w double")
    fits = hb.fit_huber(spark, df, 3, {m: (d[3], d[4]) for m, d in data.items()})
    for m, (x, y, w, alpha, eps) in data.items():
        f = fits[m]
        got = hb.huber_objective(x, y, w, f.intercept, f.coefficients, f.scale, alpha, eps)
        best = _local_huber(x, y, w, alpha, eps, iters=3000)
        assert got <= best * (1 + 1e-4)
        assert f.coefficients[0] == pytest.approx(2.0, abs=0.15)


def test_constant_feature_and_few_rows(spark):
    # a constant feature beside the intercept (as when a gain is always 0) and a model with too few rows
    rng = np.random.default_rng(3)
    xs = np.c_[np.ones(60), np.arange(60.0)]
    y = 2 * np.arange(60.0) + rng.normal(scale=0.5, size=60)
    rows = [(0, [float(v) for v in xs[i]], float(y[i]), 1.0) for i in range(60)] + [(1, [0.0, 1.0], 1.0, 1.0)]
    df = spark.createDataFrame(rows, "model int, x array<double>, y double, w double")
    fits = hb.fit_huber(spark, df, 2, {0: (0.0, 1.35), 1: (0.1, 1.35)}, min_rows=5)
    assert 1 not in fits
    f = fits[0]
    assert f.coefficients[1] == pytest.approx(2.0, abs=0.02)
    got = hb.huber_objective(xs, y, np.ones(60), f.intercept, f.coefficients, f.scale, 0.0, 1.35)
    best = _local_huber(xs[:, 1:], y, np.ones(60), 0.0, 1.35, iters=3000)
    assert got <= best * (1 + 1e-4)


def test_bank_validation_and_round_trip(spark):
    bank = spark.createDataFrame([
        ("user", 7, 14, ["a", "b"], [1.0, 2.0], 0.5),
        ("user", 7, 14, ["a", "b"], [1.0, 2.0], 0.5),          # repeated row
        ("user", 8, 14, ["a"], [1.0, 2.0], 0.5),                # length mismatch
        ("user", 9, 14, ["a", "a"], [1.0, 2.0], 0.5),           # repeated feature
        ("cohort", 7, 28, ["a", None], [1.0, 2.0], 0.5),        # null name
    ], "bank string, available_day int, target_day int, features array<string>, coefficients array<double>, "
       "intercept double")
    valid, invalid = validate_bank(bank)
    assert valid.count() == 1 and invalid.count() == 3
    terms = bank_terms(valid).orderBy("position").collect()
    assert [(t["position"], t["feature"], t["coefficient"]) for t in terms] == [(1, "a", 1.0), (2, "b", 2.0)]
    path = os.path.join(tempfile.mkdtemp(prefix="bank-"), "bank")
    store_bank(terms_to_models(bank_terms(valid)), path)
    back = read_bank(spark, path).collect()
    assert [(r["features"], r["coefficients"], r["intercept"]) for r in back] == [(["a", "b"], [1.0, 2.0], 0.5)]


def test_cohort_prediction_sums_equal_account_sums(spark, sf001):
    scored = pm.score_user_bank(spark, sf001)
    per_cohort = scored.groupBy("cohort_date", "available_day", "target_day").agg(F.sum("pred").alias("s"),
                                                                                   F.count(F.lit(1)).alias("n"))
    rollup = pm.cohort_prediction_rollup(spark, sf001)
    j = per_cohort.join(rollup, ["cohort_date", "available_day", "target_day"]).collect()
    assert len(j) == rollup.count() > 0
    for r in j:
        assert r["n"] == r["installs"]
        assert r["pred_sum"] == pytest.approx(r["s"], rel=1e-9, abs=1e-6)


def test_bank_scoring_matches_manual_dot_product(spark):
    inputs = spark.createDataFrame([("a", dt.date(2023, 9, 1), 7, 1.0, 2.0, 3.0)],
                                   "account_id string, cohort_date date, available_day int, p_gain double, "
                                   "w_gain double, net_x double")
    bank = spark.createDataFrame([(7, 28, ["w_gain", "p_gain"], [10.0, 100.0], 0.5)],
                                 "available_day int, target_day int, features array<string>, "
                                 "coefficients array<double>, intercept double")
    r = md.score_accounts(inputs, bank, names=("p_gain", "w_gain")).first()
    assert r["pred"] == pytest.approx(0.5 + 100 * 1.0 + 10 * 2.0 + 3.0)


def test_training_rows_laws(spark, sf001):
    rows = pm.horizon_training_set(spark, sf001)
    at7 = rows.where(F.col("available_day") == 7).agg(F.max(F.abs("p_gain")), F.max(F.abs("w_gain"))).first()
    assert at7[0] == 0 and at7[1] == 0
    pairs = {(r[0], r[1]) for r in rows.select("available_day", "target_day").distinct().collect()}
    assert pairs <= set(config.bank_pairs())


def test_date_folds_never_split_a_date(spark, sf001):
    folds = pm.date_folds(spark, sf001)
    per_date = folds.groupBy("cohort_date").agg(F.countDistinct("fold").alias("k")).agg(F.max("k")).first()[0]
    assert per_date == 1
    ranges = pm.fold_sizes(spark, sf001).orderBy("fold").collect()
    for a, b in zip(ranges, ranges[1:]):
        assert a["last_date"] < b["first_date"]
    assert sum(r["rows"] for r in ranges) == folds.count()


def test_fold_cuts_interpolate(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (1, 1, 2, 3, 3, 3, 4)], "cohort_date date")
    cuts = md.date_fold_cuts(df)
    base = (dt.date(2024, 1, 1) - dt.date(1970, 1, 1)).days
    # 7 values: ranks (n-1)q = 2 and 4 -> dates 2 and 3
    assert cuts == [base + 1, base + 2]


def test_standardized_training_rows_have_zero_mean(spark, sf001):
    s = pm.standardize_features(spark, sf001)
    means = s.where(F.col("fold").isin(1, 2)).agg(*[F.avg(c) for c in config.BASE_FEATURES]).first()
    assert all(abs(v) < 1e-9 for v in means)


def test_grid_search_rows_and_ranking(spark):
    rng = np.random.default_rng(11)
    n = 240
    x = rng.normal(size=(n, 3))
    y = 1.0 + x @ np.array([1.5, -0.5, 0.0]) + rng.normal(scale=0.2, size=n)
    y[:10] += 20.0                                   # planted outliers
    fold = np.repeat([1, 2, 3], n // 3)
    rows = spark.createDataFrame([(int(fold[i]), *[float(v) for v in x[i]], float(y[i])) for i in range(n)],
                                 "fold int, a double, b double, c double, y double")
    sets = {"small": ["a"], "full": ["a", "b", "c"]}
    res = tr.grid_search(spark, rows, sets, [0.01, 0.1, 0.1], [1.35, 2.0], "y")
    assert res.count() == 2 * 2 * 2 * 3               # sets x alphas (repeat dropped) x epsilons x folds
    board = tr.leaderboard(res, "mae", descending=False).orderBy("rank").collect()
    assert board[0]["feature_set"] == "full"
    assert [r["rank"] for r in board] == list(range(1, len(board) + 1))
    top = tr.top_fits(res).collect()
    assert len([r for r in top if r["scope"] == "latest_fold"]) == 8   # all 8 fits of fold 3 (fewer than 10)
    assert len([r for r in top if r["scope"] == "overall"]) == 5
    assert all(r["fold"] == 3 for r in top if r["scope"] == "latest_fold")


def test_grid_metrics_do_not_make_the_rows_again(spark):
    """The metrics are worked out when they are read, from rows that the search has kept."""
    made = spark.sparkContext.accumulator(0)

    def row(i):
        made.add(1)
        return i % 3 + 1, float(i % 7), float(i % 7 + i % 2)
    rows = spark.createDataFrame(spark.sparkContext.parallelize(range(60), 2).map(row), "fold int, a double, y double")
    found = tr.grid_search(spark, rows, {"one": ["a"]}, [0.1], [1.5], "y")
    before = made.value
    assert all(r.n_test == 20 and r.mae is not None for r in found.collect()) and made.value == before > 0


def test_wide_features_are_built_in_few_calls(spark, monkeypatch):
    """Each call that builds a column costs milliseconds, so a feature must not take several."""
    calls, col = [], F.col
    monkeypatch.setattr(F, "col", lambda name: calls.append(name) or col(name))
    assert len(hz.measures(hz.ALL_FAMILIES)) > 100 and len(calls) < 10


def test_splits_of_the_account_grid_are_prepared_side_by_side(spark, monkeypatch):
    """Three splits wait for each other here, which works only when they run at the same time."""
    columns = [f"{c}{k}" for c in ("p", "w", "ad", "net") for k in (*range(1, 29), 100)] + ["ph6", "cp1", "cp7"]
    accounts = spark.range(90).selectExpr("string(id) as account_id", "date_sub(date'2024-02-04', 60 + int(id % 40)) as cohort_date",
                                          *[f"double(id) as {c}" for c in columns])
    together = threading.Barrier(3, timeout=60)

    def propensities(_, folded, train_filter):
        together.wait()
        return folded.where(train_filter).withColumns({"payer_propensity": F.lit(0.5), "outlier_propensity": F.lit(0.1)})
    monkeypatch.setattr(pm, "_propensities", propensities)
    rows, sets = pm._user_grid_rows(spark, None, config.AS_OF, features=accounts)
    assert {f for names in sets.values() for f in names} <= set(rows.columns) and "p100" not in rows.columns
    assert rows.count() == 180 and rows.where("fold = split").count() == 0


def test_cohort_predicted_vs_actual(spark, sf001):
    rows = pm.cohort_predicted_vs_actual(spark, sf001).collect()
    assert rows
    for r in rows:
        if r["predicted"] is not None and r["actual"] is not None:
            assert r["residual"] == pytest.approx(r["actual"] - r["predicted"])
    assert len({r["cohort_date"] for r in rows}) == len(rows)


def test_training_rows_maturity_modes(spark):
    cols = {f"p{k}": 1.0 * k for k in range(1, 134)}
    cols.update({f"w{k}": 0.0 for k in range(1, 134)})
    for k in (6,):
        cols[f"ph{k}"] = 0.0
    cols.update({"cp1": 0, "cp7": 0})
    rows = [dict(cols, account_id=str(i), cohort_date=dt.date(2024, 2, 4) - dt.timedelta(days=age))
            for i, age in enumerate((10, 16, 30, 200))]
    df = spark.createDataFrame(rows)
    mature = md.horizon_training_rows(df, dt.date(2024, 2, 4), pairs=[(7, 14)])
    assert sorted(r["account_id"] for r in mature.collect()) == ["1", "2", "3"]        # older than 15 days
    newest = md.horizon_training_rows(df, dt.date(2024, 2, 4), pairs=[(7, 14)], maturity="newest")
    assert sorted(r["account_id"] for r in newest.collect()) == ["0", "1"]            # within 13 days of the newest
    assert all(r["label"] == 7.0 for r in mature.collect())


def test_metrics_by_hand(spark):
    rows = spark.createDataFrame([("a", 1.0, 2.0), ("a", 3.0, 3.0), ("a", 8.0, 6.0), ("a", None, 1.0), ("b", 2.0, 1.0)],
                                 "report_date string, actual_28 double, pred_28 double")
    found = {r.report_date: r for r in regression_metrics(rows).collect()}
    # mean 4; errors 1, 0, 2; deviations 3, 1, 4
    assert found["a"].n == 3 and found["a"].mae == pytest.approx(1) and found["a"].r2 == pytest.approx(1 - 5 / 26)
    assert found["a"].rel_mae == pytest.approx((8 / 3 - 1) / (8 / 3))
    assert (found["b"].mae, found["b"].r2, found["b"].rel_mae) == (1, None, None)


def test_merged_accounts_give_the_training_rows_of_every_pair(spark, sf001):
    """Reading the pairs off merged accounts equals the exploded training rows, counted."""
    # Stored, since sums worked out twice may differ in their last digits.
    features, pairs = stored(pm.account_features(spark, sf001), "account-features"), [(7, 14), (14, 28), (35, 100)]
    merged = md.merged_training_accounts(features, config.AS_OF, pairs).toArrow().combine_chunks().to_batches()[0]
    found = {k: Counter() for k in range(3)}
    for k, x, y, w, n in md.pair_layout(pairs)(merged, {0, 1, 2}):
        for row, label, count in zip(x.tolist(), y.tolist(), n.tolist()):
            found[k][tuple(row[1:]), label] += count
    rows = md.horizon_training_rows(features, config.AS_OF, pairs).collect()
    want = {k: Counter() for k in range(3)}
    for r in rows:
        want[pairs.index((r.available_day, r.target_day))][tuple(float(r[c]) for c in config.BANK_FEATURES), r.label] += 1
    assert found == want and len(rows) > 100


def test_equal_rows_count_as_often_as_they_occur(spark):
    rng = np.random.default_rng(1)
    x, y = rng.integers(0, 3, (200, 2)).astype(float), rng.integers(0, 5, 200).astype(float)
    df = spark.createDataFrame([(0, v.tolist(), float(t), 1.0) for v, t in zip(x, y)], "model int, x array<double>, y double, w double")
    fit = hb.fit_huber(spark, df, 2, {0: (0.1, 1.5)}, min_rows=200)[0]
    assert fit.rows == 200 and hb.huber_objective(x, y, np.ones(200), fit.intercept, fit.coefficients, fit.scale, 0.1, 1.5) \
        <= _local_huber(x, y, np.ones(200), 0.1, 1.5, 3000) * (1 + 1e-4)


def test_models_with_few_rows_are_fitted_in_few_jobs(spark, monkeypatch):
    """One task fits a small model to its end; the passes that large models need give the same fit."""
    rng = np.random.default_rng(5)
    x, y = rng.normal(size=(60, 2)), rng.standard_t(2, size=60)
    df = spark.createDataFrame([(m, v.tolist(), float(t), 1.0) for m in range(3) for v, t in zip(x * (m + 1), y)],
                               "model int, x array<double>, y double, w double")
    params = {m: (0.1, 1.2) for m in range(3)}
    spark.sparkContext.setJobGroup("small-fits", "fits of three small models")
    try:
        small = hb.fit_huber(spark, df, 2, params)
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("small-fits")) <= 12 < small[0].iterations
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    monkeypatch.setattr(hb, "ROWS_IN_TASK", 0)
    large = hb.fit_huber(spark, df, 2, params)
    for m in params:
        assert small[m].converged and small[m].objective == pytest.approx(large[m].objective, rel=1e-6)
        assert small[m].coefficients == pytest.approx(large[m].coefficients, abs=1e-3)


def test_models_that_share_few_rows_are_fitted_in_one_job(spark, monkeypatch):
    """Sharing copies of the rows gives the fits of a pass for each step, and needs no such passes."""
    rng = np.random.default_rng(3)
    rows = [(k % 4, [float(v) for v in rng.normal(size=2)], float(rng.normal()), 1.0, 1.0) for k in range(400)]
    df = spark.createDataFrame(rows, "model int, x array<double>, y double, w double, n double")
    params = {m: (0.1, 1.5) for m in range(5)}        # no row belongs to the last one

    def no_pass(*_):
        raise AssertionError("a pass over all rows")
    with monkeypatch.context() as patch:
        patch.setattr(hb, "_pass", no_pass)
        shared = hb.fit_huber(spark, df, 2, params, layout=hb.grouped_rows(2))
    monkeypatch.setattr(hb, "SHARED_ROWS_IN_TASK", 0)
    passes = hb.fit_huber(spark, df, 2, params, layout=hb.grouped_rows(2))
    assert shared.keys() == passes.keys() == {0, 1, 2, 3}
    for m, fit in shared.items():
        assert fit.rows == 100 and fit.converged and abs(fit.objective - passes[m].objective) <= 1e-6 * fit.objective


def test_cohort_steps_read_stored_features(spark, sf001):
    """The roll-ups start from stored account features, so later plans don't repeat the work on the event log."""
    features, _, recon = pm._cohort_tables(spark, sf001)
    assert "Aggregate" not in features._jdf.queryExecution().optimizedPlan().toString()
    assert "game_events" not in "".join(recon.inputFiles())


@pytest.mark.parametrize("query", ["cohort_leaderboard", "cohort_correction_training"])
def test_cohort_training_works_out_account_features_once(spark, sf001, monkeypatch, query):
    built, features = [], pm.scoring_features
    monkeypatch.setattr(pm, "scoring_features", lambda *a: built.append(a) or features(*a))
    assert getattr(pm, query)(spark, sf001).count() > 100 and len(built) == 1
