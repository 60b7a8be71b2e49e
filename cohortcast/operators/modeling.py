"""Model inputs and scoring: training rows per horizon pair, date folds, scaling, banks.

Scoring applies stored linear models by feature name: each model's
coefficients are first laid out as one column per known feature (on the bank,
one row per model), so a bank may list its features in any order and scoring
is plain column arithmetic.  Model banks hold one row per model (a few hundred
at most), so they are broadcast.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.dates import as_date_col
from ..functions.numeric import safe_div

BASE = config.BASE_FEATURES


def aligned_bank(bank: DataFrame, names, keys=("available_day", "target_day")) -> DataFrame:
    """Models with one coefficient column per known feature name (0 where a model does not use it).

    Done once on the bank (one row per model), so scoring is plain arithmetic on
    feature columns.  ``_usable`` is false when a model names a feature outside ``names``.
    """
    m = F.map_from_arrays(F.col("features"), F.col("coefficients"))
    known = F.array(*[F.lit(n) for n in names])
    terms = bank.select(*keys, "intercept", (F.size(F.array_except(F.col("features"), known)) == 0).alias("_usable"), m.alias("_terms"))
    return terms.select(*keys, "intercept", "_usable", *[F.expr(f"coalesce(try_element_at(_terms, '{n}'), 0d) as _c_{n}") for n in names])


def aligned_dot(names, start) -> Column:
    """start + sum(_c_name * name); null for a model with an unknown feature."""
    total = start
    for n in names:
        total = total + F.expr(f"_c_{n} * cast({n} as double)")
    return F.when(F.col("_usable"), total)


def account_model_inputs(features: DataFrame, known_days=config.KNOWN_DAYS, keep=("account_id", "cohort_date")) -> DataFrame:
    """The columns ``keep``, and per known day x: base features, p_gain, w_gain and net_x.

    ``features`` needs p1..p7, p_x, w_x, ad_x for the known days, w7, ph6, cp1, cp7, of accounts or
    summed over cohorts.
    """
    df = features.withColumns({f"p{k}_diff": F.expr(f"p{k} - p{k - 1}") for k in range(2, 8)})
    per_x = F.array(*[F.expr(f"struct({x} as available_day, p{x} - p7 as p_gain, w{x} - w7 as w_gain, p{x} - w{x} + ad{x} as net_x)")
                      for x in known_days])
    return df.select(*keep, *BASE, F.inline(per_x))


def score_accounts(inputs: DataFrame, bank: DataFrame, names=config.BANK_FEATURES) -> DataFrame:
    """pred = intercept + sum(coefficient * feature) + net_x for every account and model of the bank."""
    models = F.broadcast(aligned_bank(bank, names))
    j = inputs.join(models, "available_day")
    pred = aligned_dot(names, F.col("intercept")) + F.col("net_x")
    return j.select("account_id", "cohort_date", F.col("available_day").cast("int"), F.col("target_day").cast("int"),
                    "net_x", pred.alias("pred"))


def bank_accuracy(features: DataFrame, bank: DataFrame, as_of=config.AS_OF, names=config.BANK_FEATURES) -> DataFrame:
    """How far each model of ``bank`` missed the revenue of the accounts mature enough to judge it.

    ``features`` needs net_y for every target day y, besides the inputs of ``account_model_inputs``.  Which
    accounts count, and how their revenue varies, depends on the target day alone, so that is worked out
    per target day and not per model.  Errors are summed per cohort date and model before the shuffle.
    """
    targets = bank.select("target_day").distinct()
    days = sorted(int(c[3:]) for c in features.columns if c.startswith("net") and c[3:].isdigit())
    age = F.datediff(as_date_col(as_of), F.col("cohort_date"))
    actual = F.array(*[F.struct(F.lit(y).alias("target_day"), F.col(f"net{y}").alias("actual")) for y in days])
    judged = features.select(F.inline(F.filter(actual, lambda a: age > a["target_day"] + 1))).join(F.broadcast(targets), "target_day")
    means = judged.groupBy("target_day").agg(F.avg("actual").alias("mean_actual"), F.count(F.lit(1)).alias("accounts"))
    off = F.col("actual") - F.col("mean_actual")
    spread = judged.join(F.broadcast(means), "target_day").groupBy("target_day", "accounts", "mean_actual").agg(
        F.sum(off * off).alias("sst"), F.avg(F.abs(off)).alias("deviation"))

    inputs = account_model_inputs(features.withColumn("actuals", F.array(*[f"net{y}" for y in days])), keep=("cohort_date", "actuals"))
    place = F.array_position(F.array(*[F.lit(y) for y in days]), F.col("target_day").cast("int")).cast("int")
    scored = inputs.join(F.broadcast(aligned_bank(bank, names)), "available_day").where(age > F.col("target_day") + 1).select(
        "available_day", "target_day", "cohort_date", (aligned_dot(names, F.col("intercept")) + F.col("net_x")).alias("pred"),
        F.element_at("actuals", place).alias("actual"))
    error = F.col("pred") - F.col("actual")
    cohorts = scored.groupBy("available_day", "target_day", "cohort_date").agg(
        F.sum("pred").alias("pred"), F.sum(error).alias("error"), F.sum(F.abs(error)).alias("size"), F.sum(error * error).alias("square"))
    models = cohorts.groupBy("available_day", "target_day").agg(
        F.sum("pred").alias("pred"), F.sum("size").alias("size"), F.sum("square").alias("sse"), F.sum(F.abs("error")).alias("by_cohort"))
    n, mae = F.col("accounts"), F.col("size") / F.col("accounts")
    return bank.select("available_day", "target_day").join(models, ["available_day", "target_day"], "left").join(spread, "target_day", "left").select(
        F.col("available_day").cast("int"), F.col("target_day").cast("int"), F.coalesce(n, F.lit(0)).cast("long").alias("accounts"),
        (F.col("pred") / n).alias("mean_predicted"), "mean_actual", mae.alias("mae"), (1 - safe_div(F.col("sse"), F.col("sst"))).alias("r2"),
        safe_div(F.col("deviation") - mae, F.col("deviation")).alias("rel_mae"), (F.col("by_cohort") / n).alias("cohort_mae"))


def cohort_prediction_sums(features: DataFrame, bank: DataFrame, known_days=config.KNOWN_DAYS, names=config.BANK_FEATURES,
                           keys=("cohort_date",)) -> DataFrame:
    """Per cohort (by default its date) and model: installs and the sum of account predictions.

    The models and their inputs are linear in the account features, so the sum over a cohort equals the
    model applied to the cohort's feature sums (plus installs x intercept and the summed net_x):
    accounts are reduced to one row per cohort before anything is worked out per known day.
    """
    summed = sorted({"ph6", "cp1", "cp7", "w7", *(f"p{k}" for k in range(1, 8)), *(f"{c}{x}" for c in ("p", "w", "ad") for x in known_days)})
    totals = features.groupBy(*keys).agg(F.count(F.lit(1)).alias("installs"), *[F.expr(f"sum({c}) as {c}") for c in summed])
    models = F.broadcast(aligned_bank(bank, names))
    j = account_model_inputs(totals, known_days, (*keys, "installs")).join(models, "available_day")
    total = aligned_dot(names, F.col("installs") * F.col("intercept")) + F.col("net_x")
    return j.select(*keys, F.col("available_day").cast("int"), F.col("target_day").cast("int"),
                    F.col("installs").cast("long"), total.alias("pred_sum"), F.col("net_x").alias("net_x_sum"))


def correction_features(recon: DataFrame, pred_sums: DataFrame, target_day=28) -> DataFrame:
    """Cohort correction inputs per cohort date and known day: feed ratios and the bank prediction per cost."""
    p = pred_sums.where(F.col("target_day") == target_day)
    j = recon.join(p.select("cohort_date", "available_day", "pred_sum", "net_x_sum"), "cohort_date")
    cost = F.col("cost")
    return j.select("cohort_date", "available_day", "api_installs", "installs", "cost",
                    safe_div(F.col("revenue_d7"), cost).alias("revenue_d7"),
                    safe_div(F.col("withdraw_d7"), cost).alias("withdraw_d7"),
                    "payment_increase", "rpi_increase", "installs_difference",
                    safe_div(F.col("pred_sum"), cost).alias("pred"),
                    safe_div(F.col("net_x_sum"), cost).alias("net_x_roas"))


def score_correction(inputs: DataFrame, bank: DataFrame, names=config.CORRECTION_FEATURES) -> DataFrame:
    models = F.broadcast(aligned_bank(bank, names, keys=("available_day",)))
    j = inputs.join(models, "available_day")
    corrected = aligned_dot(names, F.col("intercept")) + F.col("net_x_roas")
    return j.select("cohort_date", F.col("available_day").cast("int"), corrected.alias("corrected_roas_28"))


def horizon_training_rows(features: DataFrame, as_of=config.AS_OF, pairs=None, maturity: str = "mature") -> DataFrame:
    """Per (x, y) pair, each account whose cohort is older than y + 1 days at ``as_of``: label and features.

    label = (p_y - w_y) - (p_x - w_x); the pair list is a bounded literal (one
    entry per model), exploded per account after filtering by age.  With
    ``maturity="newest"`` the age is instead counted from the newest cohort in
    ``features`` and rows aged at most y - 1 days are kept (the youngest rows,
    whose labels may be incomplete).
    """
    pairs = pairs or config.bank_pairs()
    df, old_enough = _aged_accounts(features, as_of, maturity)
    days = sorted({d for pr in pairs for d in pr})
    place = {d: k for k, d in enumerate(days, 1)}
    listed = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.lit(place[x]).alias("at_x"), F.lit(place[y]).alias("at_y"))
                       for x, y in pairs])
    paid = F.array(*[F.col(f"p{d}") for d in days])
    drawn = F.array(*[F.col(f"w{d}") for d in days])
    at = F.element_at
    rows = F.transform(F.filter(listed, lambda s: old_enough(s["y"])), lambda s: F.struct(
        s["x"].cast("int").alias("available_day"), s["y"].cast("int").alias("target_day"),
        ((at(paid, s["at_y"]) - at(drawn, s["at_y"])) - (at(paid, s["at_x"]) - at(drawn, s["at_x"]))).alias("label"),
        (at(paid, s["at_x"]) - F.col("p7")).alias("p_gain"), (at(drawn, s["at_x"]) - F.col("w7")).alias("w_gain")))
    return df.select("account_id", *BASE, F.inline(rows)).select(
        "available_day", "target_day", "account_id", "label", *BASE, "p_gain", "w_gain")


def _aged_accounts(features: DataFrame, as_of, maturity: str):
    """(accounts with daily payments and their age ``_age``, test whether the age suits a target day)."""
    df = features.withColumns({f"p{k}_diff": F.expr(f"p{k} - p{k - 1}") for k in range(2, 8)})
    if maturity == "newest":
        newest = features.agg(F.max("cohort_date")).scalar()
        return df.withColumn("_age", F.datediff(newest, F.col("cohort_date"))), lambda y: F.col("_age") <= y - 1
    return df.withColumn("_age", F.datediff(as_date_col(as_of), F.col("cohort_date"))), lambda y: F.col("_age") > y + 1


def merged_training_accounts(features: DataFrame, as_of=config.AS_OF, pairs=None) -> DataFrame:
    """The accounts behind ``horizon_training_rows`` in one row each, equal ones merged and counted in ``n``.

    Columns: ``base`` (base features), ``paid`` and ``drawn`` (cumulative payments and withdrawals on
    ``training_days(pairs)``), and ``reached``, the last target day that the account is old enough for.
    Most accounts never pay, so a few rows stand for them.
    """
    pairs = pairs or config.bank_pairs()
    df, old_enough = _aged_accounts(features, as_of, "mature")
    days = training_days(pairs)
    reached = F.greatest(F.lit(0), *[F.when(old_enough(y), y).otherwise(0) for y in sorted({y for _, y in pairs})])
    numbers = lambda names: F.expr(f"array({', '.join(f'cast({c} as double)' for c in names)})")
    return df.where(reached > 0).groupBy(numbers(BASE).alias("base"), numbers(f"p{d}" for d in days).alias("paid"),
                                         numbers(f"w{d}" for d in days).alias("drawn"), reached.alias("reached")).agg(
        F.count(F.lit(1)).cast("double").alias("n"))


def training_days(pairs) -> list:
    return sorted({d for pair in pairs for d in pair} | {7})


def pair_layout(pairs) -> Callable:
    """Reads the training rows of every pair off ``merged_training_accounts``; group k is the k-th pair."""
    place = {d: k for k, d in enumerate(training_days(pairs))}

    def layout(batch, wanted):
        base, paid, drawn = (batch[c].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1) for c in ("base", "paid", "drawn"))
        reached, n = batch["reached"].to_numpy(), batch["n"].to_numpy()
        known = np.hstack((np.ones((len(n), 1)), base, np.zeros((len(n), 2))))
        for k in sorted(wanted):
            x, y = (place[d] for d in pairs[k])
            old = reached >= pairs[k][1]
            if old.any():
                known[:, -2] = paid[:, x] - paid[:, place[7]]
                known[:, -1] = drawn[:, x] - drawn[:, place[7]]
                label = (paid[:, y] - drawn[:, y]) - (paid[:, x] - drawn[:, x])
                yield k, known[old], label[old], n[old], n[old]
    return layout


def training_accounts(features: DataFrame, as_of=config.AS_OF, ages=config.TRAINING_AGES) -> DataFrame:
    age = F.datediff(as_date_col(as_of), F.col("cohort_date"))
    return features.where(age.between(ages[0], ages[1]))


def date_fold_cuts(df: DataFrame, n_folds=3, date_col="cohort_date") -> list:
    """Cut points (as day numbers) at the k/n row-weighted quantiles of the date column.

    Only the per-date row counts reach the driver: one row per distinct date,
    bounded by the calendar, not by the data.  Quantiles interpolate linearly
    between order statistics.
    """
    day = F.datediff(F.col(date_col), F.lit(_dt.date(1970, 1, 1)))
    counts = sorted((r[0], r[1]) for r in df.groupBy(day.alias("d")).agg(F.count(F.lit(1))).collect()
                    if r[0] is not None)
    total = sum(c for _, c in counts)
    if total == 0:
        return []

    def value_at(rank):
        seen = 0
        for d, c in counts:
            if rank < seen + c:
                return d
            seen += c
        return counts[-1][0]

    cuts = []
    for k in range(1, n_folds):
        h = (total - 1) * k / n_folds
        lo = value_at(int(h))
        hi = value_at(min(int(h) + 1, total - 1))
        cuts.append(lo + (h - int(h)) * (hi - lo))
    return cuts


def date_folds(df: DataFrame, n_folds=3, date_col="cohort_date", cuts=None) -> DataFrame:
    """Contiguous folds: fold k holds dates at or below the k/n quantile (and above the previous one).

    All rows of a date share a fold, so folds never split a date.
    """
    if cuts is None:
        cuts = date_fold_cuts(df, n_folds, date_col)
    day = F.datediff(F.col(date_col), F.lit(_dt.date(1970, 1, 1)))
    fold = F.lit(n_folds)
    for k in reversed(range(1, len(cuts) + 1)):
        fold = F.when(day <= F.lit(float(cuts[k - 1])), F.lit(k)).otherwise(fold)
    return df.withColumn("fold", fold.cast("int"))


def fold_sizes(folded: DataFrame, date_col="cohort_date") -> DataFrame:
    return folded.groupBy("fold").agg(F.count(F.lit(1)).alias("rows"), F.min(date_col).alias("first_date"),
                                      F.max(date_col).alias("last_date"))


def standardize(df: DataFrame, columns, fit_on: Column) -> DataFrame:
    """Z-scores with mean and population deviation of the rows where ``fit_on`` holds; zero spread -> 1.

    The statistics are one aggregate row reaching every row as a scalar subquery.
    """
    stats = df.where(fit_on).select(F.struct(*[F.avg(c).alias(f"m_{c}") for c in columns],
                                             *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).alias("s"))
    s = stats.scalar()
    out = df.withColumn("_stats", s)
    scaled = {}
    for c in columns:
        sd = F.col(f"_stats.s_{c}")
        scaled[c] = (F.col(c) - F.col(f"_stats.m_{c}")) / F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)
    return out.withColumns(scaled).drop("_stats")


def pairwise_interactions(df: DataFrame, columns) -> DataFrame:
    cols = list(columns)
    return df.withColumns({f"{a}_times_{b}": F.col(a) * F.col(b)
                           for i, a in enumerate(cols) for b in cols[i + 1:]})
