"""Event-log quality: activity per account, arrival lateness and defect counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR, elapsed_micros
from ..functions.numeric import parse_decimal
from .events import earliest_copies
from .joins import join_split_hot


def account_activity_summary(events: DataFrame, names=config.EVENT_NAMES) -> DataFrame:
    """Per account in the log: events, a count per event type, first and last event time.

    Aggregating by account combines map-side, so a very active account costs one
    partial row per task.
    """
    ev = earliest_copies(events.where(F.col("event_date").isNotNull()),
                         ["event_uuid", "account_id", "event_name", "event_time"])
    return ev.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("events"),
        *[F.count_if(F.col("event_name") == n).alias(n) for n in names],
        F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"))


def late_arrival_profile(clean_events: DataFrame) -> DataFrame:
    lag = elapsed_micros("event_time", "received_time")
    band = (F.when(lag < MICROS_PER_HOUR, "under_1h").when(lag < MICROS_PER_DAY, "1h_1d")
            .when(lag < 7 * MICROS_PER_DAY, "1d_7d").otherwise("over_7d"))
    return clean_events.groupBy("event_date", band.alias("band")).agg(F.count(F.lit(1)).alias("events"))


DEFECTS = ("null_event_date", "unknown_event_name", "repeated_uuid", "unknown_account",
           "not_after_registration", "unparsable_amount", "orphan_success")


def event_quality_audit(events: DataFrame, accounts: DataFrame, hot: list | None = None,
                        names=config.EVENT_NAMES) -> DataFrame:
    """Count of raw event rows per defect (a row may have several; zero counts are listed)."""
    dim = accounts.select("account_id", "register_time", F.lit(True).alias("_known")).distinct()
    ev = join_split_hot(events, dim, "account_id", hot, how="left")
    row_counts = ev.agg(
        F.count_if(F.col("event_date").isNull()).alias("null_event_date"),
        F.count_if(~F.coalesce(F.col("event_name").isin(*names), F.lit(False))).alias("unknown_event_name"),
        (F.count(F.lit(1)) - F.countDistinct("event_uuid")).alias("repeated_uuid"),
        F.count_if(F.col("_known").isNull()).alias("unknown_account"),
        F.count_if(F.col("event_time") <= F.col("register_time")).alias("not_after_registration"),
        F.count_if((F.col("event_name") == "order_pay") & parse_decimal(F.col("net_amount")).isNull())
        .alias("unparsable_amount"),
    )
    applied = events.where(F.col("event_name") == "withdraw_apply").select("withdraw_id").distinct()
    successes = events.where(F.col("event_name") == "withdraw_success")
    orphans = successes.join(applied, "withdraw_id", "left_anti").agg(F.count(F.lit(1)).alias("orphan_success"))
    cells = F.array(*[F.struct(F.lit(d).alias("defect"), F.col(d).cast("long").alias("rows")) for d in DEFECTS])
    both = row_counts.withColumn("orphan_success", orphans.select("orphan_success").scalar())
    return both.select(F.inline(cells))
