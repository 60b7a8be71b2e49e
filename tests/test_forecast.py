"""The ROAS forecast queries against plain-SQL definitions, plus hand-worked examples."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortcast.operators import forecast as fc
from cohortcast.plans import forecasting as pf

from .compare import assert_matches_sql

SEG = ["media_source", "campaign_id", "cohort_date"]

CASES = [
    ("cohort_maturity", pf.COHORT_MATURITY_SQL, SEG),
    ("response_availability", pf.RESPONSE_AVAILABILITY_SQL, SEG),
    ("roi_long", pf.HORIZONS_TO_LONG_SQL, SEG + ["day"]),
    ("growth_factors", pf.GROWTH_FACTORS_SQL, ["media_source", "campaign_id", "from_day"]),
    ("chain_forecast", pf.CHAIN_FORECAST_SQL, SEG),
    ("tail_extrapolation", pf.TAIL_EXTRAPOLATION_SQL, SEG),
    ("payback_observed", pf.PAYBACK_OBSERVED_SQL, SEG),
    ("payback_interpolated", pf.PAYBACK_INTERPOLATED_SQL, SEG),
    ("payback_extrapolated", pf.PAYBACK_EXTRAPOLATED_SQL, SEG),
    ("payback_day", pf.PAYBACK_DAY_SQL, SEG),
    ("size_bucket_error_lookup", pf.SIZE_BUCKET_ERROR_LOOKUP_SQL, SEG),
    ("roas_error_band", pf.ROAS_ERROR_BAND_SQL, SEG),
    ("payback_window", pf.PAYBACK_WINDOW_SQL, SEG),
    ("daily_roas_forecast", pf.DAILY_ROAS_FORECAST_SQL, ["media_source", "campaign_id", "date"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_forecast_matches_sql(spark, request, folder, name, sql, key):
    d = request.getfixturevalue(folder)
    assert_matches_sql(getattr(pf, name)(spark, d), d, sql, key)


def _one_row(spark, **cols):
    return spark.createDataFrame([cols])


def test_tail_worked_example(spark):
    df = _one_row(spark, pred_28=1.441147, pred_90=3.129362)
    r = fc.tail(df).first()
    assert r["tail_56"] == pytest.approx(2.410509, abs=1e-5)
    assert r["tail_91"] == pytest.approx(3.172929, abs=1e-5)
    assert r["tail_147"] == pytest.approx(4.392800, abs=1e-5)


def test_payback_worked_examples(spark):
    base = {f"pred_{k}": None for k in (14, 28, 35, 42)}
    base.update({f"tail_{d}": None for d in (56, 63, 70, 77, 84, 91, 98, 100, 105, 112, 119, 120, 126, 133)})
    rows = [dict(base, pred_14=0.662594, pred_28=1.441147),
            dict(base, pred_14=0.8579, pred_28=1.865938),
            dict(base, tail_126=0.905638)]
    schema = ", ".join(f"{k} double" for k in base)
    df = spark.createDataFrame(rows, schema)
    out = df.select(fc.payback_interpolated_expr().alias("i"), fc.payback_extrapolated_expr().alias("e")).collect()
    assert out[0]["i"] == 20 and out[1]["i"] == 16
    assert out[2]["i"] is None and out[2]["e"] == 186


def test_payback_crossing_at_half_rounds_to_even(spark):
    # 14 + (1 - 0.5) * 14 / 0.5 ... built so the crossing lands on 24.5 -> 24.
    base = {f"pred_{k}": None for k in (14, 28, 35, 42)}
    base.update({f"tail_{d}": None for d in (56, 63, 70, 77, 84, 91, 98, 100, 105, 112, 119, 120, 126, 133)})
    row = dict(base, pred_14=0.5, pred_28=1.0 + 0.5 * 14 / 10.5 - 0.5 * 0 + 0.0)
    # first knot above 1 is day 28: 14 + (1 - 0.5) * 14 / (v - 0.5) = 24.5  => v = 0.5 + 7/10.5
    row["pred_28"] = 0.5 + 7 / 10.5
    df = spark.createDataFrame([row], ", ".join(f"{k} double" for k in base))
    assert df.select(fc.payback_interpolated_expr()).first()[0] == 24


def test_error_band_and_window_examples(spark):
    df = _one_row(spark, d100=0.0846624, p100=3.368980, n=5000)
    e = df.select(fc.error_band_expr(F.col("d100"), F.col("p100"), F.col("n"))).first()[0]
    assert e == pytest.approx(0.090679, abs=1e-6)
    small = _one_row(spark, d100=0.1, p100=1.0, n=250)
    e2 = small.select(fc.error_band_expr(F.col("d100"), F.col("p100"), F.col("n"))).first()[0]
    assert e2 == pytest.approx(0.1 * 1.0 * 1.5)


def test_availability_and_size_buckets(spark):
    ages = spark.createDataFrame([(a,) for a in (6, 7, 13, 14, 35, 42, 43)], "age int")
    got = [r[0] for r in ages.select(fc.availability_expr(F.col("age"))).collect()]
    assert got == [None, 7, 7, 14, 35, 35, 35]
    grid = spark.createDataFrame([(7, s, 0.1) for s in (100, 500, 1000, 15000)],
                                 "response_availability int, cohort_size int, d100 double")
    counts = spark.createDataFrame([(7, n) for n in (99, 100, 499, 500, 15000, 20000, None)],
                                   "availability int, new_device_count long")
    out = fc.with_error_lookup(counts, grid).orderBy(F.col("new_device_count").asc_nulls_last()).collect()
    assert [r["size_bucket"] for r in out] == [None, 100, 100, 500, 15000, 15000, None]


def test_chain_uplift_rule(spark):
    # Projection below the partial actual jumps to 1.1x the actual; above it stays.
    rows = [dict(r_7=1.0, r_14=2.0, g_7_14=0.5, availability=7),
            dict(r_7=1.0, r_14=1.2, g_7_14=0.5, availability=7),
            dict(r_7=1.0, r_14=1.2, g_7_14=0.5, availability=14),
            dict(r_7=1.0, r_14=None, g_7_14=0.5, availability=7)]
    df = spark.createDataFrame(rows, "r_7 double, r_14 double, g_7_14 double, availability int")
    out = [r["pred_14"] for r in fc.chain(df, pairs=((7, 14),)).collect()]
    assert out == [pytest.approx(2.2), pytest.approx(1.5), pytest.approx(1.2), pytest.approx(1.5)]


def test_maturity_from_dates_not_nulls(spark):
    roi = spark.createDataFrame([("a", "c", dt.date(2024, 1, 28), None)],
                                "media_source string, campaign_id string, cohort_date date, r_7 double")
    r = fc.cohort_maturity(roi, dt.date(2024, 2, 4), horizons=(7, 14)).first()
    assert r["age_days"] == 7 and r["mature_7"] is True and r["mature_14"] is False
