"""Account features against plain-SQL definitions, and boundary cases on hand-built rows."""

import datetime as dt

import pytest

from cohortcast import config
from cohortcast.operators import horizons as hz
from cohortcast.operators.accounts import account_cohorts
from cohortcast.plans import features as pf
from cohortcast.sources.schemas import ACCOUNTS, GAME_EVENTS

from .compare import assert_matches_sql

CASES = [
    ("account_cohorts", pf.ACCOUNT_COHORTS_SQL, ["account_id"]),
    ("valid_payments", pf.VALID_PAYMENTS_SQL, ["event_uuid"]),
    ("withdrawal_matching", pf.WITHDRAWAL_MATCHING_SQL, ["apply_uuid", "success_uuid"]),
    ("payment_horizons", pf.PAYMENT_HORIZONS_SQL, ["account_id"]),
    ("early_payment_hours", pf.EARLY_PAYMENT_HOURS_SQL, ["account_id"]),
    ("payment_counts", pf.PAYMENT_COUNTS_SQL, ["account_id"]),
    ("withdrawal_horizons", pf.WITHDRAWAL_HORIZONS_SQL, ["account_id"]),
    ("ad_revenue_horizons", pf.AD_REVENUE_HORIZONS_SQL, ["account_id"]),
    ("net_revenue_horizons", pf.NET_REVENUE_HORIZONS_SQL, ["account_id"]),
    ("daily_payment_increments", pf.DAILY_PAYMENT_INCREMENTS_SQL, ["account_id"]),
    ("net_increment_7_28", pf.NET_INCREMENT_7_28_SQL, ["account_id"]),
    ("distinct_games_played", pf.DISTINCT_GAMES_PLAYED_SQL, ["account_id"]),
    ("currency_status", pf.CURRENCY_STATUS_SQL, ["account_id"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_features_match_sql(spark, request, folder, name, sql, key):
    d = request.getfixturevalue(folder)
    assert_matches_sql(getattr(pf, name)(spark, d), d, sql, key, rel=1e-9, abs_=1e-7)


def test_sample_is_reproducible_and_exact(spark, sf001):
    a = pf.sample_accounts(spark, sf001, n=50)
    b = pf.sample_accounts(spark, sf001, n=50).repartition(7)
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    assert a.count() == 50


def _ev(uuid, acct, name, t, **kw):
    row = {f.name: None for f in GAME_EVENTS.fields}
    row.update(event_uuid=uuid, account_id=acct, event_name=name, event_time=t, event_date=t.date(),
               received_time=t)
    row.update(kw)
    return row


def test_age_boundaries(spark):
    reg = dt.datetime(2023, 9, 1, 12, 0, 0)
    accounts = spark.createDataFrame(
        [{"account_id": "a", "register_time": reg, "bundle_id": config.MAIN_APP_ID, "os": "ios",
          "country": "US", "media_source": None, "campaign_id": None},
         {"account_id": "b", "register_time": reg, "bundle_id": config.MAIN_APP_ID, "os": "ios",
          "country": "US", "media_source": None, "campaign_id": None}], ACCOUNTS)
    day = dt.timedelta(days=1)
    sec = dt.timedelta(seconds=1)
    evs = [
        _ev("u1", "a", "order_pay", reg, net_amount="1"),                      # at registration: never counts
        _ev("u2", "a", "order_pay", reg - sec, net_amount="2"),                # before registration
        _ev("u3", "a", "order_pay", reg + 8 * day - sec, net_amount="4"),      # age 7 (just under 8 days)
        _ev("u4", "a", "order_pay", reg + 8 * day, net_amount="8"),            # age 8
        _ev("u5", "a", "order_pay", reg + sec, net_amount="16", is_true=False),  # test payment
        _ev("u6", "a", "order_pay", reg + sec, net_amount="N/A"),              # unparsable: counted, adds 0
        _ev("u6", "a", "order_pay", reg + sec, net_amount="N/A"),              # repeated delivery
        _ev("w1", "a", "withdraw_apply", reg + sec, withdraw_id="x", amount=5.0, withdraw_fee=1.0),
        _ev("w2", "a", "withdraw_success", reg + 30 * day, withdraw_id="x", amount=5.0, withdraw_fee=1.0),
        _ev("w3", "a", "withdraw_apply", reg + sec, withdraw_id="y", amount=3.0, withdraw_fee=0.0),
        _ev("w4", "a", "withdraw_success", reg + 30 * day - sec, withdraw_id="y", amount=3.0, withdraw_fee=0.0),
    ]
    events = spark.createDataFrame(evs, GAME_EVENTS)
    cohorts = account_cohorts(accounts)
    fams = {"p": (7, 8), "cp": (1, 7), "w": (28, 35)}
    rows = {r["account_id"]: r for r in hz.user_features(cohorts, events, fams).collect()}
    a = rows["a"]
    assert (a["p7"], a["p8"], a["cp1"], a["cp7"]) == (4.0, 12.0, 1, 2)
    # withdrawal at exactly 30 days is outside the cap; one second before is inside (age 29)
    assert (a["w28"], a["w35"]) == (0.0, 3.0)
    assert rows["b"]["p8"] == 0.0 and rows["b"]["cp7"] == 0


def test_cohort_date_local_midnight(spark):
    rows = []
    for i, t in enumerate([dt.datetime(2023, 9, 1, 0, 0, 0), dt.datetime(2023, 9, 1, 15, 59, 59),
                           dt.datetime(2023, 9, 1, 16, 0, 0), dt.datetime(2023, 7, 31, 15, 59, 59),
                           dt.datetime(2024, 2, 3, 15, 59, 59), dt.datetime(2024, 2, 3, 16, 0, 0)]):
        rows.append({"account_id": str(i), "register_time": t, "bundle_id": config.MAIN_APP_ID, "os": None,
                     "country": None, "media_source": None, "campaign_id": None})
    rows.append({"account_id": "x", "register_time": dt.datetime(2023, 9, 1), "bundle_id": " " + config.MAIN_APP_ID,
                 "os": None, "country": None, "media_source": None, "campaign_id": None})
    out = {r["account_id"]: r["cohort_date"] for r in account_cohorts(spark.createDataFrame(rows, ACCOUNTS)).collect()}
    assert out == {"0": dt.date(2023, 9, 1), "1": dt.date(2023, 9, 1), "2": dt.date(2023, 9, 2),
                   "4": dt.date(2024, 2, 3)}
