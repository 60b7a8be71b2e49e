"""Busy accounts and missing ids do not gather in one task; exports read back with their malformed lines counted."""

import datetime as dt

from pyspark.sql import functions as F

from cohortcast.operators.events import withdrawal_pairs
from cohortcast.operators.horizons import event_hot_accounts
from cohortcast.session import scratch_path
from cohortcast.sources.exports import read_json_lines, write_json_lines
from cohortcast.sources.schemas import GAME_EVENTS

TIME = dt.datetime(2023, 9, 2, 10)


def made_up_events(spark, rows):
    """Events from (account, event name, withdrawal id)."""
    names = [f.name for f in GAME_EVENTS.fields]
    full = [{**dict.fromkeys(names), "event_uuid": f"e{k}", "account_id": account, "event_name": name, "withdraw_id": wid,
             "event_time": TIME, "event_date": TIME.date(), "received_time": TIME} for k, (account, name, wid) in enumerate(rows)]
    return spark.createDataFrame(full, GAME_EVENTS)


def test_busy_accounts_are_found_among_the_joined_events(spark):
    rows = [("payer", "order_pay", None)] * 30 + [(f"a{k}", "order_pay", None) for k in range(70)]
    rows += [(f"a{k}", "ad_done", None) for k in range(900)]
    log = made_up_events(spark, rows)
    assert event_hot_accounts(log, ["order_pay"]) == ["payer"]
    assert event_hot_accounts(log, ["ad_done"]) == []


def test_applications_without_an_id_are_spread_over_tasks(spark):
    rows = [("a", "withdraw_apply", None)] * 2000 + [("a", "withdraw_apply", "x"), ("a", "withdraw_success", "x")]
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        pairs = withdrawal_pairs(made_up_events(spark, rows))
        sizes = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
        matched = pairs.where("success_uuid is not null").count()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 2001 and matched == 1
    assert max(sizes) < 2 * 2001 / 8


def test_export_counts_only_malformed_lines(spark):
    rows = spark.createDataFrame([("a", 1.5), ("b", None), (None, 2.0)], "account_id string, p7 double")
    path = scratch_path(spark, "export")
    write_json_lines(rows, path)
    back, skipped = read_json_lines(spark, path, rows.schema)
    assert skipped == 0 and sorted(map(str, back.collect())) == sorted(map(str, rows.collect()))
    # Broken lines invented for this test: a truncated object, plain text and a wrong type.
    broken = ['{"account_id": "1", "p7": ', "not json at all", '{"account_id": "2", "p7": "abc"}']
    spark.createDataFrame([(line,) for line in broken], "value string").write.mode("append").text(path)
    back, skipped = read_json_lines(spark, path, rows.schema)
    assert skipped == 3 and back.count() == 3
