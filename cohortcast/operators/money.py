"""What accounts bring in: play sessions, daily cash per ad network, value as known day by day, country mix.

Inputs named ``events`` are rows of the clean event table, one per event.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.dates import MICROS_PER_MINUTE, elapsed_micros, whole_units
from ..functions.numeric import parse_decimal, safe_div
from .horizons import aged

_EPOCH = dt.datetime(1970, 1, 1)
#: Ages in days at which an account's value is recorded.
SNAPSHOT_AGES = (7, 42)


def _named(name: str) -> Column:
    return F.col("event_name") == name


def paid_amount() -> Column:
    """Amount of a valid, non-test payment; null for any other event."""
    return F.when(_named("order_pay") & F.coalesce("is_true", F.lit(True)), parse_decimal(F.col("net_amount")))


def ad_revenue() -> Column:
    return F.when(_named("ad_done"), F.col("revenue"))


def _total(c: Column | str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def player_sessions(events: DataFrame, gap_minutes: int = 30, tasks: int | None = None) -> DataFrame:
    """One row per account and play session; more than ``gap_minutes`` without an event end a session.

    Events in the same slot of ``gap_minutes`` always share a session, so they are summed per slot first,
    before any shuffle.  The busiest account then has at most one row per slot of the calendar, and only
    these rows are put in order.  Successful withdrawals don't count, as no player triggers them.

    ``tasks`` deals events and slots over so many tasks, for logs whose share of a task would be too large
    with the session's number of shuffle partitions.  Events are then summed after they are dealt out by
    account and slot, which spreads a busy account as well.
    """
    gap = gap_minutes * MICROS_PER_MINUTE
    slot = whole_units(elapsed_micros(F.lit(_EPOCH).cast("timestamp_ntz"), "event_time"), gap)
    dealt = lambda rows, *keys: rows.repartition(tasks, *keys) if tasks else rows
    played = events.where(~_named("withdraw_success")).select(
        "account_id", slot.alias("slot"), "event_time", "event_name", "game_id", "is_true", "net_amount", "revenue")
    slots = dealt(played, "account_id", "slot").groupBy("account_id", "slot").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("events"),
        F.collect_set(F.when(_named("game_start"), F.col("game_id"))).alias("games"),
        _total(paid_amount()).alias("paid"), _total(ad_revenue()).alias("ad_revenue"))
    in_order = Window.partitionBy("account_id").orderBy("slot")
    opens = F.coalesce(elapsed_micros(F.lag("last").over(in_order), F.col("first")) > gap, F.lit(True))
    numbered = dealt(slots, "account_id").withColumn("opens", opens.cast("long")).withColumn("session", F.sum("opens").over(in_order))
    return numbered.groupBy("account_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("events").alias("events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("games")))).cast("long").alias("games"),
        F.sum("paid").alias("paid"), F.sum("ad_revenue").alias("ad_revenue")).drop("session")


def cash_ledger(events: DataFrame, accounts: DataFrame, costs: DataFrame, start=config.COHORT_START, end=config.AS_OF) -> DataFrame:
    """Spend, player money and running balance per ad network of ``costs`` and date from ``start`` to ``end``.

    Money counts on the day it moved.  Events are summed per account and day before they meet the
    accounts, so a busy account brings one row per day to the join.
    """
    moved = ("payments", "withdrawals", "ad_revenue")
    daily = events.where(F.col("event_date").between(F.lit(start), F.lit(end))).groupBy("account_id", "event_date").agg(
        _total(paid_amount()).alias("payments"), _total(F.when(_named("withdraw_success"), F.col("amount"))).alias("withdrawals"),
        _total(ad_revenue()).alias("ad_revenue"))
    networks = costs.select("media_source").distinct()
    earned = daily.join(accounts.select("account_id", "media_source"), "account_id").groupBy("media_source", F.col("event_date").alias("date")).agg(
        *[F.sum(c).alias(c) for c in moved]).join(networks, "media_source", "left_semi")
    spent = costs.groupBy("media_source", F.col("cohort_date").alias("date")).agg(_total("cost").alias("spend")) \
        .where(F.col("date").between(F.lit(start), F.lit(end)))
    calendar = networks.select("media_source", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    rows = calendar.unionByName(spent, True).unionByName(earned, True).groupBy("media_source", "date").agg(
        *[_total(c).alias(c) for c in ("spend", *moved)])
    so_far = Window.partitionBy("media_source").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    change = F.col("payments") - F.col("withdrawals") + F.col("ad_revenue") - F.col("spend")
    return rows.withColumn("balance", F.sum(change).over(so_far)).withColumn("lowest_balance", F.min("balance").over(so_far))


def value_changes(events: DataFrame, accounts: DataFrame, hot: list, cap_days: int = config.WITHDRAW_CAP_DAYS) -> DataFrame:
    """Money per account and ``known_on``, the first run date at which it could be known.

    A run knows what was received before its date began.  Of an event's copies the one received first
    counts, so later copies never change what an earlier run saw.  A withdrawal is known once both its
    application and its success are.  ``hot`` lists the busiest accounts.
    """
    known = F.date_add(F.to_date("received_time"), 1)
    nothing = F.lit(0.0)
    earned = events.where(_named("order_pay") | _named("ad_done")).select(
        "account_id", F.col("event_time").alias("ts"), known.alias("known_on"), paid_amount().alias("paid"),
        nothing.alias("withdrawn"), ad_revenue().alias("ad_revenue"))
    asked = events.where(_named("withdraw_apply") & F.col("withdraw_id").isNotNull()).select(
        "withdraw_id", "account_id", known.alias("asked_on"))
    done = events.where(_named("withdraw_success") & F.col("withdraw_id").isNotNull()).select(
        "withdraw_id", F.col("event_time").alias("ts"), known.alias("done_on"), F.col("amount").alias("withdrawn"))
    drawn = asked.join(done, "withdraw_id").select(
        "account_id", "ts", F.greatest("asked_on", "done_on").alias("known_on"), nothing.alias("paid"), "withdrawn", nothing.alias("ad_revenue"))
    facts = aged(earned.unionByName(drawn), accounts, hot=hot)
    return facts.groupBy("account_id", "known_on").agg(
        _total("paid").alias("paid"), _total(F.when(F.col("age_day") < cap_days, F.col("withdrawn"))).alias("withdrawn"),
        _total("ad_revenue").alias("ad_revenue"))


def value_snapshots(changes: DataFrame, accounts: DataFrame, first, last, ages=SNAPSHOT_AGES) -> DataFrame:
    """What each account was known to be worth on every run date from ``first`` to ``last`` at which its age is in ``ages``.

    All run dates come from one pass: changes are added up along an account's own run dates, of which it
    has at most one per day of age.
    """
    begin = F.greatest(F.lit(first), F.date_add("cohort_date", ages[0]))
    end = F.least(F.lit(last), F.date_add("cohort_date", ages[1]))
    watched = accounts.where(begin <= end).select("account_id", "cohort_date", begin.alias("begin"), end.alias("end"))
    money = ("paid", "withdrawn", "ad_revenue")
    joined = watched.join(changes.groupBy("account_id").agg(F.collect_list(F.struct("known_on", *money)).alias("changes")), "account_id", "left")
    # An empty change on each run date makes sure that every date has a row.
    dated = F.transform(F.sequence("begin", "end"), lambda d: F.struct(d.alias("known_on"), *[F.lit(0.0).alias(c) for c in money]))
    rows = joined.select("account_id", "cohort_date", "begin", "end", F.inline(F.concat(dated, F.coalesce("changes", F.array()))))
    daily = rows.withColumn("run_date", F.greatest("known_on", "begin")).where("run_date <= end").groupBy("account_id", "cohort_date", "run_date").agg(
        *[F.sum(c).alias(c) for c in money])
    so_far = Window.partitionBy("account_id").orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    known = daily.select("run_date", "account_id", F.datediff("run_date", "cohort_date").cast("int").alias("age_days"),
                         *[F.sum(c).over(so_far).alias(c) for c in money])
    return known.withColumn("net", F.col("paid") - F.col("withdrawn") + F.col("ad_revenue"))


def country_adjusted(values: DataFrame, accounts: int | Column) -> DataFrame:
    """Mean ``value`` per ad network, as it is and with every country weighted by its share of all ``accounts``.

    Null networks and countries are groups of their own.  Rows are reduced to one per network and
    country first.
    """
    cells = values.groupBy("media_source", "country").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"))
    weight = F.sum("n").over(Window.partitionBy("country")) / accounts
    return cells.withColumn("weight", weight).groupBy("media_source").agg(
        F.sum("n").alias("accounts"), safe_div(F.sum("total"), F.sum("n")).alias("mean_value"),
        (F.sum(F.col("total") / F.col("n") * F.col("weight")) / F.sum("weight")).alias("adjusted_value"), F.sum("weight").alias("covered_weight"))
