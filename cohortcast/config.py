"""Constants of the mobile-game LTV workload.

These values define the published features and reports: the app id that marks
main accounts, the local time zone of a cohort date, the horizons at which
revenue is measured, the forecast knots and the fixed coefficients of the
forecast, payback and error-band formulas.
"""

from __future__ import annotations

import datetime as _dt

# Bundle id of the main app; matched exactly (case and spaces matter).
MAIN_APP_ID = "app.orchardgames.slots"
# Cohort dates are local dates in UTC+8.
LOCAL_UTC_OFFSET_HOURS = 8

COHORT_START = _dt.date(2023, 8, 1)
COHORT_END = _dt.date(2024, 2, 3)
AS_OF = _dt.date(2024, 2, 4)

# Event names the collector may send.
EVENT_NAMES = (
    "order_pay",
    "withdraw_apply",
    "withdraw_success",
    "game_start",
    "currency_change",
    "ad_done",
    "session_start",
)

# Horizons past day 28: weekly to day 133, plus day 100.
LONG_HORIZONS = tuple(range(35, 134, 7)) + (100,)
# Payment and ad-revenue horizons: days 1-28 and the long horizons (44 in all).
DAY_HORIZONS = tuple(range(1, 29)) + LONG_HORIZONS
# Withdrawal horizons: days 1, 3, 7-28 and the long horizons (40 in all).
WITHDRAW_HORIZONS = (1, 3) + tuple(range(7, 29)) + LONG_HORIZONS
# Net revenue horizons: days 7-28 and the long horizons.
NET_HORIZONS = tuple(range(7, 29)) + LONG_HORIZONS
# Withdrawals count only when they succeed within this many days of registration.
WITHDRAW_CAP_DAYS = 30
EARLY_PAYMENT_HOURS = (1, 6)
PAYMENT_COUNT_DAYS = (1, 3, 7)
GAME_DAYS = tuple(range(1, 8))
GAME_WINDOW_DAYS = 31
CURRENCY_DAYS = (1, 3, 7)

# Horizons of the cohort ROAS feed.
ROI_HORIZONS = (7, 14, 21, 28, 35, 42, 56, 90)
# Adjacent horizon pairs over which growth is learned and chained.
GROWTH_PAIRS = ((7, 14), (14, 21), (21, 28), (28, 35), (35, 42), (42, 56), (56, 90))
# Horizons a cohort's forecast may take as observed.
AVAILABILITY_STEPS = (7, 14, 21, 28, 35)
# Cohort ages used to learn growth, and ages that receive a forecast.
HISTORY_AGES = (7, 95)
FORECAST_AGES = (7, 42)
# A chained value below the partial actual jumps to this multiple of it.
CHAIN_UPLIFT = 1.1

# Tail: a damped straight line through day 90, slope measured from day 28.
TAIL_DAYS = tuple(range(56, 148, 7)) + (100, 120)
TAIL_DAMPING = 0.8
TAIL_SLOPE_SPAN = 62
TAIL_ORIGIN_DAY = 89

# Payback search knots, in search order.
PAYBACK_KNOTS = (14, 28, 35, 42, 56, 63, 70, 77, 84, 91, 98, 100, 105, 112, 119, 120, 126, 133)
# Beyond the knots: extrapolate from the day-126 forecast at a fixed weekly gain.
EXTRAPOLATION_SOURCE_DAY = 126
EXTRAPOLATION_ANCHOR_DAY = 147
EXTRAPOLATION_WEEKLY_GAIN = 0.017

# Day-100 error band.
ERROR_BASE = 0.97
ERROR_SLOPE = 0.03
SMALL_COHORT_DEVICES = 500
SMALL_COHORT_PIVOT = 1000
PAYBACK_WINDOW_FACTOR = 1.3

# Horizons published in the daily report, in column order.
REPORT_HORIZONS = (14, 28, 56, 63, 70, 77, 84, 91, 98, 100, 105, 112, 119, 126, 133, 140, 147)

# Account model bank: known days, target days and base features.
KNOWN_DAYS = tuple(range(7, 29)) + (35,)
TARGET_DAYS = (14, 28) + tuple(range(56, 134, 7)) + (100,)
BASE_FEATURES = ("p2_diff", "p3_diff", "p4_diff", "p5_diff", "p6_diff", "p7_diff",
                 "w7", "p1", "ph6", "cp7", "cp1")
BANK_FEATURES = BASE_FEATURES + ("p_gain", "w_gain")
# Accounts whose cohort is this old at as_of train the account model.
TRAINING_AGES = (60, 100)

# Cohort correction bank.
CORRECTION_TARGETS = (14, 28)
CORRECTION_FEATURES = ("revenue_d7", "withdraw_d7", "payment_increase", "rpi_increase",
                       "installs_difference", "pred")
CORRECTION_MIN_INSTALLS = 50

# Reported-actuals export horizons.
BI_HORIZONS = (7, 14, 28, 35, 90, 120)


def bank_pairs(known_days=KNOWN_DAYS, target_days=TARGET_DAYS):
    """(known day, target day) pairs with the target later than the known day."""
    return [(x, y) for x in known_days for y in target_days if y > x]


def correction_pairs(known_days=KNOWN_DAYS, target_days=CORRECTION_TARGETS):
    return [(x, y) for x in known_days for y in target_days if y > x]
