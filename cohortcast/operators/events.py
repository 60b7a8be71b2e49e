"""Event scans: one event type at a time, repeated deliveries collapsed, needed properties only.

Rows sharing an ``event_uuid`` are one event; the copy received first is kept
(ties broken by the projected columns, nulls first, so the choice is
deterministic even when copies disagree).  The reduction is an aggregation by
uuid over only the needed columns, combined map-side and spread by the uuid
hash, so a very active account does not skew it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import parse_decimal


def earliest_copies(rows: DataFrame, columns) -> DataFrame:
    """One row per event_uuid with ``columns``: the earliest received copy, ties by the columns (nulls first)."""
    rest = [c for c in columns if c != "event_uuid"]
    best = rows.groupBy("event_uuid").agg(F.min(F.struct("received_time", *rest)).alias("_r"))
    return best.select("event_uuid", *[F.col(f"_r.{c}").alias(c) for c in rest])


def event_scan(events: DataFrame, name: str | tuple, columns) -> DataFrame:
    """Rows of one (or several) event types with a date partition, projected, one per event."""
    names = (name,) if isinstance(name, str) else tuple(name)
    cond = F.col("event_date").isNotNull() & (
        (F.col("event_name") == names[0]) if len(names) == 1 else F.col("event_name").isin(*names))
    return earliest_copies(events.where(cond), columns)


def valid_payment_rows(events: DataFrame) -> DataFrame:
    """Valid, non-test payments: ``order_pay`` with ``is_true`` null or true; amount parsed."""
    pays = events.where((F.col("event_name") == "order_pay") & F.col("event_date").isNotNull()
                        & F.coalesce(F.col("is_true"), F.lit(True)))
    one = earliest_copies(pays, ["event_uuid", "account_id", "event_time", "event_date", "net_amount"])
    return one.select("event_uuid", "account_id", "event_time", "event_date",
                      parse_decimal(F.col("net_amount")).alias("amount"))


def withdrawal_pairs(events: DataFrame) -> DataFrame:
    """Each application paired with every success of the same withdrawal id; unmatched applications kept."""
    cols = ["event_uuid", "account_id", "withdraw_id", "event_time", "amount", "withdraw_fee"]
    apps = event_scan(events, "withdraw_apply", cols)
    wins = event_scan(events, "withdraw_success", cols)
    a = apps.select(F.col("event_uuid").alias("apply_uuid"), "account_id", "withdraw_id",
                    F.col("event_time").alias("apply_time"),
                    (F.col("amount") - F.col("withdraw_fee")).alias("apply_net"),
                    F.col("amount").alias("apply_gross"))
    s = wins.select(F.col("event_uuid").alias("success_uuid"), F.col("withdraw_id").alias("_sid"),
                    F.col("event_time").alias("success_time"),
                    (F.col("amount") - F.col("withdraw_fee")).alias("success_net"),
                    F.col("amount").alias("success_gross"))
    # Applications without an id match nothing; keys of their own spread them over the tasks.
    key = F.coalesce(F.concat(F.lit("id "), a["withdraw_id"]), F.concat(F.lit("none "), a["apply_uuid"]))
    joined = a.join(s, key == F.concat(F.lit("id "), s["_sid"]), "left")
    return joined.select("apply_uuid", "success_uuid", "account_id", "withdraw_id", "apply_time", "apply_net",
                         "success_time", "success_net", "success_gross", "apply_gross")


def kind_rows(df: DataFrame, kind: str, ts: Column, v1: Column, v2: Column | None = None,
              v3: Column | None = None) -> DataFrame:
    """Uniform ledger rows (account_id, kind, ts, v1, v2, v3) for one fact family."""
    nul = F.lit(None).cast("double")
    return df.select("account_id", F.lit(kind).alias("kind"), ts.alias("ts"),
                     v1.cast("double").alias("v1"),
                     (v2 if v2 is not None else nul).cast("double").alias("v2"),
                     (v3 if v3 is not None else nul).cast("double").alias("v3"))
