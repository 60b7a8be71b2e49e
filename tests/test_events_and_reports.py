"""Clean event table, late-event merge with restart, forecast backfill and report writing."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortcast.plans import backfill as pbf
from cohortcast.plans import cohorts as pc
from cohortcast.plans import events as pev
from cohortcast.plans import forecasting as pfo
from cohortcast.sources import events as sev
from cohortcast.sources.schemas import GAME_EVENTS
from cohortcast.sources.tables import read_table

from .compare import assert_matches_sql


def test_ingest_matches_sql(spark, odd):
    assert_matches_sql(pev.ingest_game_events(spark, odd), odd, pev.INGEST_GAME_EVENTS_SQL, ["event_uuid"])


def test_late_arrival_matches_sql(spark, odd):
    assert_matches_sql(pc.late_arrival_profile(spark, odd), odd, pev.LATE_ARRIVAL_PROFILE_SQL, ["event_date", "band"])


def test_late_arrival_reads_only_the_columns_it_needs(spark, odd):
    plan = pc.late_arrival_profile(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "received_time" in plan and "net_amount" not in plan and "revenue" not in plan


def _rows(uuid, received, name="order_pay", date=dt.date(2024, 1, 1)):
    r = {f.name: None for f in GAME_EVENTS.fields}
    r.update(event_uuid=uuid, account_id="a", event_name=name, event_time=dt.datetime(2024, 1, 1, 1),
             event_date=date, received_time=received, net_amount="1.00")
    return r


def test_larger_logs_are_dealt_over_more_tasks(spark):
    """The sorted share of a task must not grow with the log."""
    d0 = dt.datetime(2024, 1, 1, 2)
    rows = [tuple(_rows(f"u{i % 30}", d0 + dt.timedelta(hours=i)).values()) for i in range(60)]
    raw = spark.createDataFrame(spark.sparkContext.parallelize(rows, 20), GAME_EVENTS)
    clean = sev.clean_events(raw)[0]
    assert clean.rdd.getNumPartitions() == 80 > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert {r["event_uuid"]: r["received_time"] for r in clean.collect()} == {
        f"u{i}": d0 + dt.timedelta(hours=i) for i in range(30)}


def test_appended_events_make_one_file_per_type_and_date(spark):
    d0 = dt.datetime(2024, 1, 1, 2)
    rows = [tuple(_rows(f"u{i}", d0, date=dt.date(2024, 1, 1 + i // 2 % 2)).values()) for i in range(40)]
    table = os.path.join(tempfile.mkdtemp(prefix="append-"), "events")
    sev.append_new_events(spark, spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), GAME_EVENTS), table, "b1")
    files = sorted(os.path.basename(folder) for folder, _, names in os.walk(table) for n in names
                   if n.startswith("part-") and n.endswith(".parquet"))
    assert files == ["event_date=2024-01-01", "event_date=2024-01-02"]
    assert sev.read_clean_events(spark, table).count() == 40


def test_merge_resumes_without_duplicates_or_losses(spark):
    d0 = dt.datetime(2024, 1, 1, 2)
    raw = spark.createDataFrame([
        _rows("u1", d0), _rows("u1", d0 + dt.timedelta(days=3)),      # re-sent three days later
        _rows("u2", d0 + dt.timedelta(days=1)), _rows("u2", d0 + dt.timedelta(days=1)),   # exact copy
        _rows("u3", d0 + dt.timedelta(days=2), date=None),             # no date partition: quarantined
        _rows("u4", d0 + dt.timedelta(days=4), name="bogus"),          # unknown name: quarantined
        _rows("u5", d0 + dt.timedelta(days=4)),
    ], GAME_EVENTS)
    work = tempfile.mkdtemp(prefix="merge-")
    table, quarantine, mark = (os.path.join(work, n) for n in ("t", "q", "mark"))
    # a stop after the first two batches: run on the early part, then resume on the whole log
    sev.merge_late_events(spark, raw.where(F.col("received_time") < d0 + dt.timedelta(days=1, hours=22)),
                          table, quarantine, mark)
    sev.merge_late_events(spark, raw, table, quarantine, mark)
    # a replayed batch (mark lost) adds nothing twice
    os.remove(mark)
    sev.merge_late_events(spark, raw, table, quarantine, mark)
    got = sev.read_clean_events(spark, table)
    want = sev.clean_events(raw)[0]
    assert got.count() == 3
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    kept = {r["event_uuid"]: r["received_time"] for r in got.collect()}
    assert kept["u1"] == d0


def _late_log(spark):
    """Each of six days receives an event of its own date and one of 1 January."""
    days = [dt.datetime(2024, 1, 1 + i, 2) for i in range(6)]
    return spark.createDataFrame([_rows(f"{kind}{d.day}", d, date=date) for d in days
                                  for kind, date in (("own", d.date()), ("late", days[0].date()))], GAME_EVENTS)


def test_late_events_of_many_batches_share_a_file(spark):
    work = tempfile.mkdtemp(prefix="merge-")
    table, quarantine, mark = (os.path.join(work, n) for n in ("t", "q", "mark"))
    assert sev.merge_late_events(spark, _late_log(spark), table, quarantine, mark) == 6
    parts = [n for n in os.listdir(f"{table}/event_name=order_pay/event_date=2024-01-01") if n.endswith(".parquet")]
    assert len(parts) == 2
    assert sev.read_clean_events(spark, table).count() == 12


def test_backfill_equals_daily_forecast_per_run_date(spark, sf001):
    start = dt.date(2024, 1, 20)
    back = pbf.forecast_backfill(spark, sf001, start, dt.date(2024, 1, 22))
    for day in (start, dt.date(2024, 1, 22)):
        one = pfo.daily_roas_forecast(spark, sf001, day)
        part = back.where(F.col("as_of") == day).drop("as_of")
        assert part.count() == one.count() > 0
        a = {r["date"]: r for r in part.collect()}
        for r in one.collect():
            for c in one.columns:
                x, y = a[r["date"]][c], r[c]
                assert (x is None and y is None) or x == y or abs(x - y) < 1e-9


def test_quarantine_reasons(spark, odd):
    q = pev.event_quarantine(spark, odd)
    reasons = {r[0] for r in q.select("reason").distinct().collect()}
    assert reasons <= {"null event_date", "unknown event_name"}
    raw = read_table(spark, odd, "game_events")
    assert q.count() == raw.where(F.col("event_date").isNull()).count() + raw.where(
        F.col("event_date").isNotNull() & ~F.col("event_name").isin(*__import__("cohortcast.config").config.EVENT_NAMES)).count()
