"""Physical plan shape: pushed filters, pruned columns, broadcast lookups, no Python evaluation."""

import contextlib
import io

from cohortcast.plans import features as pfe
from cohortcast.plans import forecasting as pfo


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_daily_forecast_plan(spark, sf001):
    plan = _plan(pfo.daily_roas_forecast(spark, sf001))
    assert "BroadcastHashJoin" in plan            # the error grid is a broadcast lookup
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning(media_source") <= 1   # one shuffle of the feed by segment


def test_feature_scan_prunes_and_pushes(spark, sf001):
    plan = _plan(pfe.payment_horizons(spark, sf001))
    assert "EqualTo(event_name,order_pay)" in plan
    assert "IsNotNull(event_date)" in plan
    assert "GreaterThanOrEqual(register_time" in plan           # cohort range on the raw timestamp
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema:") and "event_uuid" in line]
    assert scans and all("revenue" not in s and "game_id" not in s for s in scans)
    assert "EvalPython" not in plan
