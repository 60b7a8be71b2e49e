"""Landed cohort feeds: ROAS feed, ad-cost feed and the reported-actuals export.

Each ``ingest_*`` returns ``(clean, quarantine)``: the parsed feed, and the rows
set aside with a ``reason``.  Exact repeated landings count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.dates import parse_iso_date, parse_yyyymmdd, yyyymmdd
from ..functions.numeric import finite_or_null, parse_bracket_percent


def ingest_cohort_roi(raw: DataFrame, horizons=config.ROI_HORIZONS):
    """One row per (date_str, media_source, campaign_id); rates r_k with NaN/inf as null.

    The feed is partitioned by segment before repeated landings are dropped, so
    the forecast's per-segment window reuses that partitioning (one shuffle in
    all); a segment holds at most one row per cohort date and its copies.
    """
    distinct = raw.repartition("media_source", "campaign_id").distinct()
    parsed = distinct.withColumn("cohort_date", parse_iso_date(F.col("date_str")))
    clean = parsed.where(F.col("cohort_date").isNotNull()).select(
        "cohort_date",
        yyyymmdd("cohort_date").alias("date"),
        "media_source",
        "campaign_id",
        F.col("new_device_count").cast("long").alias("new_device_count"),
        F.col("cost").cast("double").alias("cost"),
        *[finite_or_null(F.col(f"recycle_worths_{k}day_rate")).alias(f"r_{k}") for k in horizons],
    )
    quarantine = parsed.where(F.col("cohort_date").isNull()).drop("cohort_date") \
        .withColumn("reason", F.lit("unparsable date_str"))
    return clean, quarantine


def ingest_media_cost(raw: DataFrame):
    """Parsed cost feed: account list split and trimmed, blanks dropped, duplicates kept."""
    distinct = raw.distinct()
    parsed = distinct.withColumn("cohort_date", parse_yyyymmdd(F.col("stat_date")))
    ids = F.filter(F.transform(F.split(F.coalesce(F.col("user_ids"), F.lit("")), ","), lambda x: F.trim(x, F.lit(" \t\n\x0b\f\r"))),
                   lambda x: x != "")
    clean = parsed.where(F.col("cohort_date").isNotNull()).select(
        "cohort_date", "media_source", "campaign_id", "cost", "revenue_d7", "withdraw_d7",
        ids.alias("account_ids"),
    ).withColumn("api_installs", F.size("account_ids").cast("long"))
    quarantine = parsed.where(F.col("cohort_date").isNull()).drop("cohort_date") \
        .withColumn("reason", F.lit("unparsable stat_date"))
    return clean, quarantine


def write_media_cost(clean: DataFrame, path: str) -> None:
    """Store the parsed feed partitioned by cohort date; a rerun replaces only its dates."""
    (clean.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("cohort_date").parquet(path))


def ingest_bi_export(raw: DataFrame, horizons=config.BI_HORIZONS):
    """Reported actuals: summary and undated rows dropped, percentage cells as rates."""
    parsed = raw.withColumn("cohort_date", parse_yyyymmdd(F.col("date_label")))
    clean = parsed.where(F.col("cohort_date").isNotNull()).select(
        "cohort_date",
        "channel",
        F.col("register_new").cast("long").alias("register_new"),
        *[parse_bracket_percent(F.col(f"recovery_{k}d")).alias(f"rate_{k}") for k in horizons],
    ).distinct()
    quarantine = parsed.where(F.col("cohort_date").isNull()).drop("cohort_date") \
        .withColumn("reason", F.when(F.col("date_label") == "--", "summary row").otherwise("unparsable date_label"))
    return clean, quarantine
