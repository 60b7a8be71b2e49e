"""Per-account revenue features at many horizons since registration.

All fact families (payments, ad revenue, successful withdrawals, currency
changes) are unioned into one narrow ledger ``(account_id, kind, ts, v1..v3)``,
joined once to the accounts (hot accounts split out, see ``joins``), aged once
(whole elapsed days, hours and minutes from the exact microsecond difference)
and aggregated once per account with conditional sums.  The aggregation combines
map-side, so each task ships at most one partial row per account.

Ages follow "whole elapsed units": ``age <= k days`` means
``event_time < register_time + (k+1) days``; events at or before registration
never count.  Accounts without events get 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, elapsed_micros, whole_units
from ..functions.numeric import safe_div
from .events import event_scan, kind_rows, valid_payment_rows, withdrawal_pairs
from .joins import hot_keys, join_split_hot

PAY, AD, WD, CUR = "pay", "ad", "wd", "cur"
#: The event whose account each kind of ledger row belongs to.
EVENT_OF = {PAY: "order_pay", AD: "ad_done", WD: "withdraw_apply", CUR: "currency_change"}


def event_hot_accounts(events: DataFrame, names) -> list:
    """Accounts owning a large share of the dated events of the given types."""
    joined = events.where(F.col("event_date").isNotNull() & F.col("event_name").isin(*names))
    return hot_keys(joined.select("account_id"), "account_id")


def ledger(events: DataFrame, kinds) -> DataFrame:
    parts = []
    if PAY in kinds:
        parts.append(kind_rows(valid_payment_rows(events), PAY, F.col("event_time"), F.col("amount")))
    if AD in kinds:
        ads = event_scan(events, "ad_done", ["event_uuid", "account_id", "event_time", "revenue"])
        parts.append(kind_rows(ads, AD, F.col("event_time"), F.col("revenue")))
    if WD in kinds:
        pairs = withdrawal_pairs(events).where(F.col("success_uuid").isNotNull())
        parts.append(kind_rows(pairs, WD, F.col("success_time"), F.col("success_gross")))
    if CUR in kinds:
        cur = event_scan(events, "currency_change",
                         ["event_uuid", "account_id", "event_time", "coin_change", "bonus_change", "money_change"])
        parts.append(kind_rows(cur, CUR, F.col("event_time"), F.col("coin_change"), F.col("bonus_change"),
                               F.col("money_change")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def aged(facts: DataFrame, cohorts: DataFrame, ts: str = "ts", hot: list | None = None, extra=()) -> DataFrame:
    """Facts of the given accounts strictly after registration, with whole elapsed days/hours/minutes.

    ``extra`` names columns of ``cohorts`` to carry along.
    """
    dim = cohorts.select("account_id", "register_time", *extra)
    joined = join_split_hot(facts, dim, "account_id", hot)
    us = elapsed_micros("register_time", ts)
    return (joined.withColumn("_us", us).where(F.col("_us") > 0)
            .withColumns({"age_day": whole_units(F.col("_us"), MICROS_PER_DAY),
                          "age_hour": whole_units(F.col("_us"), MICROS_PER_HOUR),
                          "age_min": whole_units(F.col("_us"), MICROS_PER_MINUTE)}))


def _sum_if(cond: str, value: str = "v1") -> str:
    return f"sum(case when {cond} then coalesce({value}, 0d) end)"


def measures(families: dict) -> list:
    """Aggregate expressions for the requested feature families.

    ``families`` maps a family name to its horizons: ``p`` (payment days), ``ph``
    (payment hours), ``cp`` (payment counts), ``w`` (withdrawal days), ``ad`` (ad
    days), ``cur`` (currency days, counted in minutes).

    They are SQL text: built call by call, a few hundred expressions take longer than small event logs.
    """
    families = {name: (tuple(dict.fromkeys(h)) if isinstance(h, (tuple, list)) else h)
                for name, h in families.items()}
    out = {}
    for h in families.get("p", ()):
        out[f"p{h}"] = _sum_if(f"kind = '{PAY}' and age_day <= {h}")
    for h in families.get("ph", ()):
        out[f"ph{h}"] = _sum_if(f"kind = '{PAY}' and age_hour <= {h}")
    for h in families.get("cp", ()):
        out[f"cp{h}"] = f"count_if(kind = '{PAY}' and age_day <= {h})"
    cap = families.get("w_cap_days", config.WITHDRAW_CAP_DAYS)
    drawn = f"kind = '{WD}'" if cap is None else f"kind = '{WD}' and age_day <= {cap - 1}"
    for h in families.get("w", ()):
        out[f"w{h}"] = _sum_if(f"{drawn} and age_day <= {h}")
    for h in families.get("ad", ()):
        out[f"ad{h}"] = _sum_if(f"kind = '{AD}' and age_day <= {h}")
    for h in families.get("net", ()):
        signed = f"case when kind in ('{PAY}', '{AD}') then coalesce(v1, 0d) when {drawn} then -coalesce(v1, 0d) else 0d end"
        out[f"net{h}"] = f"sum(case when age_day <= {h} then {signed} end)"
    for h in families.get("cur", ()):
        for name, value in (("coin", "v1"), ("bonus", "v2"), ("money", "v3")):
            out[f"{name}_status_d{h}"] = _sum_if(f"kind = '{CUR}' and age_min <= {h * 1440}", value)
    return [F.expr(f"{value} as {name}") for name, value in out.items()]


def _kinds(families):
    kinds = set()
    if {"p", "ph", "cp", "net"} & families.keys():
        kinds.add(PAY)
    if {"w", "net"} & families.keys():
        kinds.add(WD)
    if {"ad", "net"} & families.keys():
        kinds.add(AD)
    if "cur" in families:
        kinds.add(CUR)
    return kinds


def user_features(cohorts: DataFrame, events: DataFrame, families: dict, hot: list | None = None,
                  extra=()) -> DataFrame:
    """One row per account of ``cohorts`` with the requested feature families (0 without events).

    Family ``net`` sums payments and ad revenue minus capped withdrawals in one
    signed sum per horizon.  ``extra`` names columns of ``cohorts`` to carry along.
    """
    if hot is None:
        hot = event_hot_accounts(events, sorted(EVENT_OF[k] for k in _kinds(families)))
    facts = aged(ledger(events, _kinds(families)), cohorts, hot=hot)
    exprs = measures(families)
    agg = facts.groupBy("account_id").agg(*exprs)
    names = [c for c in agg.columns if c != "account_id"]
    base = cohorts.select("account_id", "cohort_date", *extra)
    joined = base.join(agg, "account_id", "left")
    return joined.select("account_id", "cohort_date", *[c for c in extra if c in joined.columns], *[
        F.expr(f"coalesce({n}, {'0L' if n.startswith('cp') else '0d'}) as {n}") for n in names])


ALL_FAMILIES = {
    "p": config.DAY_HORIZONS,
    "ph": config.EARLY_PAYMENT_HOURS,
    "cp": config.PAYMENT_COUNT_DAYS,
    "w": config.WITHDRAW_HORIZONS,
    "ad": config.DAY_HORIZONS,
}


def net_columns(df: DataFrame, horizons=config.NET_HORIZONS) -> dict:
    """net{k} = p{k} - w{k} + ad{k}."""
    return {f"net{k}": F.expr(f"p{k} - w{k} + ad{k}") for k in horizons}


def daily_increments(days=range(2, 8)) -> dict:
    return {f"p{k}_diff": F.col(f"p{k}") - F.col(f"p{k - 1}") for k in days}


def net_increment(df: DataFrame, start=7, end=28) -> DataFrame:
    inc = F.col(f"net{end}") - F.col(f"net{start}")
    return df.withColumns({"increment": inc, "relative_increment": safe_div(inc, F.col(f"net{start}"))})


def distinct_games(cohorts: DataFrame, events: DataFrame, days=config.GAME_DAYS, window_days=config.GAME_WINDOW_DAYS,
                   hot: list | None = None) -> DataFrame:
    """Distinct games started by day k (and within hour 1): first start per game, then counted.

    The per-(account, game) minimum combines map-side, so the counting step sees
    at most one row per game and account.
    """
    if hot is None:
        hot = event_hot_accounts(events, ["game_start"])
    games = event_scan(events, "game_start", ["event_uuid", "account_id", "event_time", "game_id"]) \
        .where(F.col("game_id").isNotNull())
    facts = aged(games, cohorts, ts="event_time", hot=hot).where(F.col("age_day") <= window_days - 1)
    first = facts.groupBy("account_id", "game_id").agg(F.min("_us").alias("_first"))
    d = whole_units(F.col("_first"), MICROS_PER_DAY)
    h = whole_units(F.col("_first"), MICROS_PER_HOUR)
    agg = first.groupBy("account_id").agg(*[F.count_if(d <= k).alias(f"games_played_d{k}") for k in days],
                                          F.count_if(h <= 1).alias("games_played_h1"))
    names = [f"games_played_d{k}" for k in days] + ["games_played_h1"]
    joined = cohorts.select("account_id").join(agg, "account_id", "left")
    return joined.select("account_id", *[F.coalesce(F.col(n), F.lit(0).cast("long")).alias(n) for n in names])
