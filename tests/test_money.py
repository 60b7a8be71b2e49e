"""Sessions, cash per network, value snapshots and country mix: against plain SQL, and by hand."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from cohortcast.operators import money as mo
from cohortcast.plans import money as pm
from cohortcast.sources.events import clean_events, tasks_for
from cohortcast.sources.schemas import GAME_EVENTS

from .compare import assert_matches_sql

NOON = dt.datetime(2024, 1, 10, 12)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query, sql, key", [
    (pm.player_sessions, pm.PLAYER_SESSIONS_SQL, ["account_id", "session_start"]),
    (pm.network_cash_ledger, pm.NETWORK_CASH_LEDGER_SQL, ["media_source", "date"]),
    (pm.account_value_snapshots, pm.ACCOUNT_VALUE_SNAPSHOTS_SQL, ["run_date", "account_id"]),
    (pm.country_adjusted_value, pm.COUNTRY_ADJUSTED_VALUE_SQL, ["media_source"]),
])
def test_matches_sql(spark, folder, query, sql, key, request):
    folder = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, folder), folder, sql, key, abs_=1e-6)


def made_up_events(spark, rows):
    """Events made up for a test; properties that a row leaves out are null."""
    return spark.createDataFrame([tuple(row.get(f.name) for f in GAME_EVENTS.fields) for row in rows], GAME_EVENTS)


def test_sessions_of_larger_logs_come_from_more_tasks(spark):
    """The events of a task, which it sorts in memory, must not grow with the log."""
    rows = [(str(k), "a", "game_start", NOON, NOON.date(), NOON) + (None,) * (len(GAME_EVENTS.fields) - 6) for k in range(40)]
    log = spark.createDataFrame(spark.sparkContext.parallelize(rows, 20), GAME_EVENTS)
    sessions = mo.player_sessions(clean_events(log)[0])
    assert "hashpartitioning(event_uuid" in (plan := sessions._jdf.queryExecution().executedPlan().toString())
    assert ", 80), REPARTITION_BY_NUM" in plan
    assert [r.events for r in sessions.collect()] == [40]


def test_sessions_of_larger_logs_are_put_in_order_by_more_tasks(spark):
    rows = [(str(k), f"a{k % 4}", "game_start", NOON, NOON.date(), NOON) + (None,) * (len(GAME_EVENTS.fields) - 6) for k in range(40)]
    log = spark.createDataFrame(spark.sparkContext.parallelize(rows, 20), GAME_EVENTS)
    assert tasks_for(log) == 80 and tasks_for(log.coalesce(1)) is None
    sessions = mo.player_sessions(clean_events(log)[0], tasks=tasks_for(log))
    plan = sessions._jdf.queryExecution().executedPlan().toString()
    for keys in (r"account_id#\d+, slot#\d+L?", r"account_id#\d+"):
        assert re.search(rf"hashpartitioning\({keys}, 80\)", plan)
    assert sorted((r.account_id, r.events) for r in sessions.collect()) == [(f"a{k}", 10) for k in range(4)]


def test_exactly_thirty_minutes_stay_in_the_session(spark):
    after = [0, 30, 60, 90.001]
    events = made_up_events(spark, [{"event_uuid": str(k), "account_id": "a", "event_name": "game_start", "game_id": f"g{k % 2}",
                                     "event_time": NOON + dt.timedelta(minutes=m)} for k, m in enumerate(after)])
    found = mo.player_sessions(events).orderBy("session_start").collect()
    assert [(r.events, r.games, r.session_start) for r in found] == [(3, 2, NOON), (1, 1, NOON + dt.timedelta(minutes=90.001))]


def test_later_deliveries_leave_earlier_snapshots_alone(spark):
    registered = NOON - dt.timedelta(days=9)
    accounts = spark.createDataFrame([("a", registered, registered.date())], "account_id string, register_time timestamp_ntz, cohort_date date")
    paid = lambda uuid, amount, received: {"event_uuid": uuid, "account_id": "a", "event_name": "order_pay", "net_amount": amount,
                                           "event_time": registered + dt.timedelta(hours=1), "received_time": received}
    events = made_up_events(spark, [paid("x", "5", registered), paid("y", "7", dt.datetime(2024, 1, 10))])
    found = mo.value_snapshots(mo.value_changes(events, accounts, []), accounts, dt.date(2024, 1, 9), dt.date(2024, 1, 12))
    # An event received as a date begins is known from the next run on.
    assert [(r.run_date.day, r.age_days, r.net) for r in found.orderBy("run_date").collect()] == [(9, 8, 5.0), (10, 9, 5.0), (11, 10, 12.0), (12, 11, 12.0)]


def test_a_rerun_replaces_its_run_dates_only(spark, sf001, tmp_path):
    path = str(tmp_path / "snapshots")
    day = lambda d: dt.date(2023, 9, d)
    values = lambda first, last: {(r.run_date, r.account_id): r.net for r in pm.account_value_snapshots(spark, sf001, path, first, last).collect()}
    before = values(day(1), day(2))
    after = values(day(2), day(3))
    assert {d for d, _ in before} == {day(1), day(2)} and {d for d, _ in after} == {day(1), day(2), day(3)}
    assert {k: after[k] for k in before} == pytest.approx(before)


def test_equal_country_mix_changes_nothing(spark):
    values = spark.createDataFrame([(n, c, v) for n, v in (("x", 1.0), ("y", 3.0), (None, 5.0)) for c in ("us", "us", None)],
                                   "media_source string, country string, value double")
    for r in mo.country_adjusted(values, 9).collect():
        assert r.adjusted_value == pytest.approx(r.mean_value) and r.covered_weight == pytest.approx(1) and r.accounts == 3
    one = mo.country_adjusted(values.where("media_source is not null or country is null"), 7).where(F.col("media_source").isNull()).first()
    assert one.covered_weight == pytest.approx(3 / 7)
