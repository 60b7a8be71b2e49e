"""Declared schemas of the input tables; readers never infer."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ACCOUNTS = _struct(
    ("account_id", S), ("register_time", TS), ("bundle_id", S), ("os", S), ("country", S),
    ("media_source", S), ("campaign_id", S),
)

GAME_EVENTS = _struct(
    ("event_uuid", S), ("account_id", S), ("event_name", S), ("event_time", TS),
    ("event_date", T.DateType()), ("received_time", TS), ("os", S), ("pay_enter_name", S),
    ("payment_type", S), ("net_amount", S), ("is_true", B), ("withdraw_id", S), ("amount", D),
    ("withdraw_fee", D), ("game_id", S), ("coin_change", D), ("bonus_change", D),
    ("money_change", D), ("revenue", D),
)

MEDIA_COST = _struct(
    ("stat_date", I), ("media_source", S), ("campaign_id", S), ("cost", D), ("revenue_d7", D),
    ("withdraw_d7", D), ("user_ids", S),
)

COHORT_ROI = _struct(
    ("date_str", S), ("media_source", S), ("campaign_id", S), ("new_device_count", L), ("cost", D),
    *[(f"recycle_worths_{k}day_rate", D) for k in (7, 14, 21, 28, 35, 42, 56, 90)],
)

BI_EXPORT = _struct(
    ("date_label", S), ("channel", S), ("register_new", L),
    *[(f"recovery_{k}d", S) for k in (7, 14, 28, 35, 90, 120)],
)

ROAS_ERROR_GRID = _struct(("response_availability", I), ("cohort_size", I), ("d100", D))

FORECAST_HISTORY = _struct(
    ("report_date", T.DateType()), ("date", I), ("media_source", S),
    *[(f"pred_{k}", D) for k in (14, 28, 56, 63, 70, 77, 84, 91, 98, 100, 105, 112, 119, 126, 133, 140, 147)],
    ("roas_d100_error", D), ("pred_payback", L), ("pb_window_error", D),
)

REPORT_ARCHIVE = _struct(
    ("report_date", T.DateType()), ("date", I), ("media_source", S), ("campaign_id", S),
    *[(f"pred_{k}", D) for k in (14, 28, 56, 63, 70, 77, 84, 91, 98, 100, 105, 112, 119, 126, 133, 140, 147)],
    ("roas_d100_error", D),
)

ROAS_ACTUALS = _struct(
    ("cohort_date", T.DateType()), ("media_source", S), ("campaign_id", S), ("day", I), ("roas", D),
)

LTV_MODEL_BANK = _struct(
    ("bank", S), ("available_day", I), ("target_day", I), ("features", T.ArrayType(S)),
    ("coefficients", T.ArrayType(D)), ("intercept", D),
)

TABLES = {
    "accounts": ACCOUNTS,
    "game_events": GAME_EVENTS,
    "media_cost": MEDIA_COST,
    "cohort_roi": COHORT_ROI,
    "bi_export": BI_EXPORT,
    "roas_error_grid": ROAS_ERROR_GRID,
    "forecast_history": FORECAST_HISTORY,
    "report_archive": REPORT_ARCHIVE,
    "roas_actuals": ROAS_ACTUALS,
    "ltv_model_bank": LTV_MODEL_BANK,
}
