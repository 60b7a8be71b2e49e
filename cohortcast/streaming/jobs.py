"""Streaming jobs: event de-duplication, running cohort payment totals and hourly ad revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.events import event_scan, valid_payment_rows
from ..sources.events import append_new_events, clean_events, write_quarantine
from ..sources.files import exists


def _run(stream: DataFrame, handler, checkpoint_path: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def event_dedup_stream(spark: SparkSession, stream: DataFrame, table_path: str, quarantine_path: str,
                       checkpoint_path: str, available_now: bool = True):
    """Continuously append new valid events (earliest copy per uuid) to the clean partitioned table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        clean, quarantine = clean_events(batch)
        append_new_events(spark, clean, table_path, f"stream-{batch_id}")
        write_quarantine(quarantine, quarantine_path, f"stream-{batch_id}")
    return _run(stream, handle, checkpoint_path, available_now)


def _append_new_keys(spark, rows: DataFrame, path: str, keys, partition: str) -> None:
    if exists(spark, path):
        known = spark.read.parquet(path).select(*keys)
        rows = rows.join(known, list(keys), "left_anti")
    rows.write.mode("append").partitionBy(partition).parquet(path)


def _refresh(spark, ledger_path: str, output_path: str, touched: DataFrame, partition: str, aggregate) -> None:
    """Recompute the output for the partitions a batch touched from the ledger; replace only those."""
    ledger = spark.read.parquet(ledger_path).join(touched, partition, "left_semi")
    out = aggregate(ledger)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition)
     .parquet(output_path))


def cohort_payments_stream(spark: SparkSession, stream: DataFrame, cohorts: DataFrame, ledger_path: str,
                           output_path: str, checkpoint_path: str, available_now: bool = True):
    """Running per-cohort payment totals: payments, distinct payers and amount, updated in place.

    The ledger keeps one row per counted payment (uuid, cohort, account, amount),
    partitioned by cohort date; a batch's new payments are appended and only the
    cohort dates it touched are recounted, exactly.
    """
    dim = cohorts.select("account_id", "register_time", "cohort_date")

    def handle(batch: DataFrame, batch_id: int) -> None:
        pays = valid_payment_rows(batch).join(dim, "account_id") \
            .where(F.col("event_time") > F.col("register_time")) \
            .select("event_uuid", "cohort_date", "account_id", "amount")
        pays = pays.persist()
        _append_new_keys(spark, pays, ledger_path, ("event_uuid", "cohort_date"), "cohort_date")
        touched = pays.select("cohort_date").distinct()
        _refresh(spark, ledger_path, output_path, touched, "cohort_date", lambda led: led.groupBy("cohort_date").agg(
            F.count(F.lit(1)).alias("payments"), F.countDistinct("account_id").alias("payers"),
            F.sum("amount").alias("amount")))
        pays.unpersist()
    return _run(stream, handle, checkpoint_path, available_now)


def hourly_ad_revenue_stream(spark: SparkSession, stream: DataFrame, ledger_path: str, output_path: str,
                             checkpoint_path: str, available_now: bool = True):
    """Hourly ad revenue by event time, late events included, recounted per touched day."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        ads = event_scan(batch, "ad_done", ["event_uuid", "event_time", "account_id", "revenue"]).select(
            "event_uuid", F.date_trunc("hour", F.col("event_time")).cast("timestamp_ntz").alias("hour_start"),
            "account_id", "revenue").withColumn("hour_day", F.to_date("hour_start"))
        ads = ads.persist()
        _append_new_keys(spark, ads, ledger_path, ("event_uuid", "hour_day"), "hour_day")
        touched = ads.select("hour_day").distinct()
        _refresh(spark, ledger_path, output_path, touched, "hour_day", lambda led: led.groupBy("hour_day", "hour_start").agg(
            F.count(F.lit(1)).alias("impressions"), F.sum("revenue").alias("revenue"),
            F.countDistinct("account_id").alias("accounts")))
        ads.unpersist()
    return _run(stream, handle, checkpoint_path, available_now)


def read_cohort_payments(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.parquet(output_path).select("cohort_date", "payments", "payers", "amount")


def read_hourly_ad_revenue(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.parquet(output_path).select("hour_start", "impressions", "revenue", "accounts")
