"""First-payment curve: against plain SQL, and by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortcast.operators.payers import first_payment_curve
from cohortcast.plans import payers as pp

from .compare import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_curve_matches_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert_matches_sql(pp.first_payment_curve(spark, folder), folder, pp.FIRST_PAYMENT_CURVE_SQL, ["media_source", "day"])


def test_young_accounts_count_as_far_as_observed(spark):
    end = dt.datetime(2024, 1, 10)
    ages = {"a": 3, "b": 3, "c": 1, "d": 0}  # whole days observed
    accounts = spark.createDataFrame([(k, end - dt.timedelta(days=n, hours=5), None) for k, n in ages.items()],
                                     "account_id string, register_time timestamp_ntz, media_source string")
    paid = spark.createDataFrame([("a", 1), ("c", 4)], "account_id string, day long")
    found = first_payment_curve(accounts, paid, F.lit(end).cast("timestamp_ntz")).orderBy("day").collect()
    assert [tuple(r)[1:] for r in found] == [(0, 3, 0, 0.0), (1, 2, 1, 0.5), (2, 1, 0, 0.5)]
