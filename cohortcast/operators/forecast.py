"""Cohort ROAS forecast: maturity, growth learning, chained forecast, tail, payback, error bands.

The input is the cleaned ROAS feed (``sources.feeds.ingest_cohort_roi``): one
row per segment and cohort date with observed cumulative ROAS ``r_k``.  A cell
past a cohort's age holds the value so far, so maturity always comes from dates.

Growth factors are learned per segment from older cohorts and applied to the
young cohorts of the same segment.  Both live in the same segment partition, so
the whole forecast needs a single shuffle (a window partitioned by segment); a
segment holds at most one row per cohort date of the history window, so no
partition grows with the data beyond that bound.

``as_of`` may be a date or a Column, which lets one plan forecast many run
dates at once (``as_of`` then belongs to the segment keys).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.arrays import floor_in, int_array
from ..functions.dates import as_date_col
from ..functions.numeric import round_half_even, safe_div

SEGMENT = ("media_source", "campaign_id")


def with_age(roi: DataFrame, as_of) -> DataFrame:
    """Adds ``age_days``: whole days from the cohort date to ``as_of`` (negative for later dates)."""
    return roi.withColumn("age_days", F.datediff(as_date_col(as_of), F.col("cohort_date")).cast("int"))


def availability_expr(age: Column, steps=config.AVAILABILITY_STEPS) -> Column:
    """Largest step not above the age; null below the first step."""
    return floor_in(int_array(steps), age)


def cohort_maturity(roi: DataFrame, as_of=config.AS_OF, keys=SEGMENT, horizons=config.ROI_HORIZONS) -> DataFrame:
    aged = with_age(roi, as_of)
    return aged.select(*keys, "cohort_date", "age_days",
                       *[(F.col("age_days") >= k).alias(f"mature_{k}") for k in horizons])


def response_availability(roi: DataFrame, as_of=config.AS_OF, keys=SEGMENT) -> DataFrame:
    aged = with_age(roi, as_of)
    return aged.select(*keys, "cohort_date", "age_days", availability_expr(F.col("age_days")).alias("availability"))


def horizons_to_long(roi: DataFrame, as_of=config.AS_OF, keys=SEGMENT, horizons=config.ROI_HORIZONS) -> DataFrame:
    """One row per segment, cohort and horizon: the observed rate (nulls kept) and maturity."""
    aged = with_age(roi, as_of)
    cells = F.array(*[F.struct(F.lit(k).alias("day"), F.col(f"r_{k}").alias("rate")) for k in horizons])
    return (aged.select(*keys, "cohort_date", "age_days", F.inline(cells))
            .select(*keys, "cohort_date", F.col("day").cast("int").alias("day"), "rate",
                    (F.col("age_days") >= F.col("day")).alias("mature")))


def growth_ratio(frm: int, to: int) -> Column:
    r_from, r_to = F.col(f"r_{frm}"), F.col(f"r_{to}")
    return F.when(r_from.isNotNull() & r_to.isNotNull() & (r_from != 0), safe_div(r_to - r_from, r_from))


def history(roi: DataFrame, as_of, ages=config.HISTORY_AGES) -> DataFrame:
    aged = with_age(roi, as_of)
    return aged.where(F.col("age_days").between(ages[0], ages[1]))


def growth_factors(roi: DataFrame, as_of=config.AS_OF, keys=SEGMENT, pairs=config.GROWTH_PAIRS,
                   history_ages=config.HISTORY_AGES) -> DataFrame:
    """Mean relative growth per segment and adjacent horizon pair, over cohorts old enough for ``to``."""
    hist = history(roi, as_of, history_ages)
    steps = F.array(*[
        F.struct(F.lit(f).alias("from_day"), F.lit(t).alias("to_day"),
                 F.when(F.col("age_days") >= t, growth_ratio(f, t)).alias("ratio"))
        for f, t in pairs
    ])
    return (hist.select(*keys, F.inline(steps))
            .groupBy(*keys, "from_day", "to_day")
            .agg(F.avg("ratio").alias("growth"), F.count("ratio").alias("cohorts"))
            .select(*keys, F.col("from_day").cast("int").alias("from_day"),
                    F.col("to_day").cast("int").alias("to_day"), "growth", "cohorts"))


def _with_segment_growth(hist: DataFrame, keys, pairs) -> DataFrame:
    """Attach each segment's growth factors ``g_{from}_{to}`` to its rows (one shuffle by segment)."""
    w = Window.partitionBy(*keys)
    return hist.withColumns({
        f"g_{f}_{t}": F.avg(F.when(F.col("age_days") >= t, growth_ratio(f, t))).over(w) for f, t in pairs
    })


def chain(df: DataFrame, pairs=config.GROWTH_PAIRS, uplift=config.CHAIN_UPLIFT) -> DataFrame:
    """``pred_k`` by chaining: observed within availability, else grown from the previous step.

    A grown value below the partial actual jumps to ``uplift`` times that actual.
    """
    out = df.withColumn("pred_7", F.col("r_7"))
    for f, t in pairs:
        grown = F.col(f"pred_{f}") * (F.lit(1.0) + F.col(f"g_{f}_{t}"))
        r_to = F.col(f"r_{t}")
        forecast = F.when(grown.isNotNull() & r_to.isNotNull() & (grown < r_to), F.lit(uplift) * r_to).otherwise(grown)
        out = out.withColumn(f"pred_{t}", F.when(F.col("availability") >= t, r_to).otherwise(forecast))
    return out


def tail(df: DataFrame, days=config.TAIL_DAYS, damping=config.TAIL_DAMPING, span=config.TAIL_SLOPE_SPAN,
         origin=config.TAIL_ORIGIN_DAY) -> DataFrame:
    """``tail_d``: a damped line through the day-90 forecast with the day-28-to-90 slope."""
    slope = (F.col("pred_90") - F.col("pred_28")) / F.lit(float(span))
    return df.withColumns({
        f"tail_{d}": F.col("pred_90") + F.lit(damping) * slope * F.lit(float(d - origin)) for d in days
    })


def knot_value(day: int) -> Column:
    """Forecast value used at a payback knot: chained up to day 42, the tail from day 56."""
    return F.col(f"pred_{day}") if day <= 42 else F.col(f"tail_{day}")


def payback_observed_expr(age: Column, horizons=config.ROI_HORIZONS) -> Column:
    crossed = F.array(*[F.when((F.lit(k) <= age) & (F.col(f"r_{k}") > 1), F.lit(k)) for k in horizons])
    return F.array_min(F.filter(crossed, lambda v: v.isNotNull())).cast("int")


def payback_interpolated_expr(knots=config.PAYBACK_KNOTS) -> Column:
    """Linear interpolation between the first knot above 1 and its predecessor ((0, 0) before the first)."""
    segments = []
    prev_day, prev_val = F.lit(0.0), F.lit(0.0)
    for d in knots:
        v = knot_value(d)
        segments.append(F.struct(F.lit(float(d)).alias("d1"), v.cast("double").alias("v1"),
                                 prev_day.alias("d0"), prev_val.cast("double").alias("v0")))
        prev_day, prev_val = F.lit(float(d)), v
    first = F.get(F.filter(F.array(*segments), lambda s: s["v1"] > 1), 0)
    day = first["d0"] + (F.lit(1.0) - first["v0"]) * F.try_divide(first["d1"] - first["d0"], first["v1"] - first["v0"])
    return round_half_even(day, 0).cast("long")


def payback_extrapolated_expr(source_day=config.EXTRAPOLATION_SOURCE_DAY, anchor=config.EXTRAPOLATION_ANCHOR_DAY,
                              weekly_gain=config.EXTRAPOLATION_WEEKLY_GAIN) -> Column:
    value = F.lit(float(anchor)) + (F.lit(1.0) - knot_value(source_day)) / F.lit(weekly_gain) * F.lit(7.0)
    return round_half_even(value, 0).cast("long")


def any_knot_above_one(knots=config.PAYBACK_KNOTS) -> Column:
    return F.coalesce(F.greatest(*[knot_value(d) for d in knots]) > 1, F.lit(False))


def forecast_frame(roi: DataFrame, as_of=config.AS_OF, keys=SEGMENT, pairs=config.GROWTH_PAIRS,
                   history_ages=config.HISTORY_AGES, forecast_ages=config.FORECAST_AGES) -> DataFrame:
    """Young cohorts with availability, growth, chained forecast, tail and payback columns."""
    hist = history(roi, as_of, history_ages)
    grown = _with_segment_growth(hist, keys, pairs)
    young = grown.where(F.col("age_days").between(forecast_ages[0], forecast_ages[1]))
    young = young.withColumn("availability", availability_expr(F.col("age_days")))
    out = tail(chain(young, pairs))
    return out.withColumns({
        "payback_observed": payback_observed_expr(F.col("age_days")),
        "payback_interpolated": payback_interpolated_expr(),
        "payback_extrapolated": payback_extrapolated_expr(),
        "regime": F.when(any_knot_above_one(), F.lit("interpolated")).otherwise(F.lit("extrapolated")),
    }).withColumn(
        "pred_payback",
        F.when(F.col("regime") == "interpolated", F.col("payback_interpolated")).otherwise(F.col("payback_extrapolated")),
    )


def with_error_lookup(frame: DataFrame, grid: DataFrame) -> DataFrame:
    """Size bucket (largest grid size not above the device count) and the grid's day-100 error.

    The grid is a fixed lookup (availability steps x size buckets), so it is
    broadcast; its bucket edges reach every row as one scalar subquery.
    """
    edges = grid.agg(F.array_sort(F.collect_set(F.col("cohort_size")))).scalar()
    lookup = grid.select(F.col("response_availability").alias("availability"),
                         F.col("cohort_size").alias("size_bucket"), "d100").distinct()
    bucketed = (frame.withColumn("_edges", edges)
                .withColumn("size_bucket", floor_in(F.col("_edges"), F.col("new_device_count")).cast("int"))
                .drop("_edges"))
    return bucketed.join(F.broadcast(lookup), ["availability", "size_bucket"], "left")


def error_band_expr(d100: Column, p100: Column, devices: Column) -> Column:
    base = d100 * (F.lit(config.ERROR_BASE) + F.lit(config.ERROR_SLOPE) * p100)
    widen = (F.lit(float(config.SMALL_COHORT_PIVOT)) - devices) / F.lit(float(config.SMALL_COHORT_DEVICES))
    return F.when(devices < config.SMALL_COHORT_DEVICES, base * widen).otherwise(base)


def with_error_bands(frame: DataFrame, grid: DataFrame) -> DataFrame:
    looked = with_error_lookup(frame, grid)
    looked = looked.withColumn("roas_d100_error", error_band_expr(F.col("d100"), F.col("tail_100"), F.col("new_device_count")))
    window = round_half_even(F.col("roas_d100_error") * F.lit(config.PAYBACK_WINDOW_FACTOR) * F.col("pred_payback"), 0)
    return looked.withColumn("pb_window_error", window.cast("double"))


def report_columns(keys=SEGMENT):
    """The daily report's columns: integer date, segment, 17 forecasts, error and payback."""
    preds = []
    for k in config.REPORT_HORIZONS:
        src = f"pred_{k}" if k <= 42 else f"tail_{k}"
        preds.append(F.col(src).alias(f"pred_{k}"))
    return [F.col("date"), *[F.col(k) for k in keys], *preds, F.col("roas_d100_error"),
            F.col("pred_payback").cast("long").alias("pred_payback"), F.col("pb_window_error")]


def daily_forecast(roi: DataFrame, grid: DataFrame, as_of=config.AS_OF, keys=SEGMENT) -> DataFrame:
    """The daily report: one row per segment and young cohort."""
    frame = with_error_bands(forecast_frame(roi, as_of, keys), grid)
    return frame.select(*report_columns(keys))


def proportional_tail(frame: DataFrame, rate: Column, days=tuple(range(56, 148, 7)) + (100,)) -> DataFrame:
    """Alternative tail: the day-28 forecast grown at one daily rate, ``P_28 (1 + rate (d - 28))``."""
    return frame.withColumns({
        f"prop_{d}": F.col("pred_28") * (F.lit(1.0) + rate * F.lit(float(d - 28))) for d in days
    })
