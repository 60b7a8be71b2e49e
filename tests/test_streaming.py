"""Streaming jobs resume from their checkpoint without losing or repeating events."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from cohortcast import config
from cohortcast.sources.events import clean_events, read_clean_events
from cohortcast.sources.schemas import ACCOUNTS, GAME_EVENTS
from cohortcast.streaming import jobs


def _event(uuid, name, t, received, account="a", **kw):
    r = {f.name: None for f in GAME_EVENTS.fields}
    r.update(event_uuid=uuid, account_id=account, event_name=name, event_time=t, event_date=t.date(),
             received_time=received)
    r.update(kw)
    return r


T0 = dt.datetime(2023, 9, 2, 10)
DAY = dt.timedelta(days=1)
EARLY = [
    _event("p1", "order_pay", T0, T0, net_amount="4.99"),
    _event("p2", "order_pay", T0 + DAY, T0 + DAY, account="b", net_amount="1.00"),
    _event("a1", "ad_done", T0, T0, revenue=0.5),
    _event("x1", "mystery", T0, T0),                                   # unknown name: quarantined
]
LATE = [
    _event("p1", "order_pay", T0, T0 + 5 * DAY, net_amount="4.99"),     # re-sent five days later
    _event("p3", "order_pay", T0 + 2 * DAY, T0 + 9 * DAY, net_amount="2.50"),  # arrives nine days late
    _event("a2", "ad_done", T0 + dt.timedelta(minutes=5), T0 + 6 * DAY, account="b", revenue=0.25),
]


def _write(spark, rows, folder, name):
    spark.createDataFrame(rows, GAME_EVENTS).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _stream(spark, incoming):
    return spark.readStream.schema(GAME_EVENTS).option("recursiveFileLookup", "true").parquet(incoming)


def test_event_dedup_resumes_from_checkpoint(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    incoming = os.path.join(work, "incoming")
    table, quarantine, ckpt = (os.path.join(work, n) for n in ("table", "quarantine", "ckpt"))
    _write(spark, EARLY, incoming, "day1")
    jobs.event_dedup_stream(spark, _stream(spark, incoming), table, quarantine, ckpt).awaitTermination()
    first = read_clean_events(spark, table).count()
    _write(spark, LATE, incoming, "day2")
    jobs.event_dedup_stream(spark, _stream(spark, incoming), table, quarantine, ckpt).awaitTermination()
    # a third start with nothing new changes nothing
    jobs.event_dedup_stream(spark, _stream(spark, incoming), table, quarantine, ckpt).awaitTermination()
    got = read_clean_events(spark, table)
    want = clean_events(spark.createDataFrame(EARLY + LATE, GAME_EVENTS))[0]
    assert first == 3
    assert got.count() == want.count() == 5
    assert got.exceptAll(want).count() == 0
    assert got.where(F.col("event_uuid") == "p1").first()["received_time"] == T0
    assert spark.read.parquet(quarantine).count() == 1


def test_cohort_payments_and_hourly_ads_resume(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    incoming = os.path.join(work, "incoming")
    accounts = spark.createDataFrame([
        {"account_id": "a", "register_time": T0 - DAY, "bundle_id": config.MAIN_APP_ID, "os": "ios", "country": "US",
         "media_source": None, "campaign_id": None},
        {"account_id": "b", "register_time": T0 - DAY + dt.timedelta(hours=20), "bundle_id": config.MAIN_APP_ID,
         "os": "ios", "country": "US", "media_source": None, "campaign_id": None}], ACCOUNTS)
    from cohortcast.operators.accounts import account_cohorts
    cohorts = account_cohorts(accounts)
    pay_out, ad_out = os.path.join(work, "pay_out"), os.path.join(work, "ad_out")
    for rows, name in ((EARLY, "day1"), (LATE, "day2")):
        _write(spark, rows, incoming, name)
        jobs.cohort_payments_stream(spark, _stream(spark, incoming), cohorts, os.path.join(work, "pay_ledger"),
                                    pay_out, os.path.join(work, "pay_ckpt")).awaitTermination()
        jobs.hourly_ad_revenue_stream(spark, _stream(spark, incoming), os.path.join(work, "ad_ledger"), ad_out,
                                      os.path.join(work, "ad_ckpt")).awaitTermination()
    pays = {r["cohort_date"]: r for r in jobs.read_cohort_payments(spark, pay_out).collect()}
    # a registered 2023-09-01 10:00 UTC (local 09-01 18:00); b at 2023-09-02 06:00 UTC (local 09-02 14:00)
    assert pays[dt.date(2023, 9, 1)]["payments"] == 2 and pays[dt.date(2023, 9, 1)]["payers"] == 1
    assert abs(pays[dt.date(2023, 9, 1)]["amount"] - 7.49) < 1e-9
    assert pays[dt.date(2023, 9, 2)]["payments"] == 1
    hours = {r["hour_start"]: r for r in jobs.read_hourly_ad_revenue(spark, ad_out).collect()}
    h = hours[dt.datetime(2023, 9, 2, 10)]
    assert (h["impressions"], h["accounts"]) == (2, 2) and abs(h["revenue"] - 0.75) < 1e-9
