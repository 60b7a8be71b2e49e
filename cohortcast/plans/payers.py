"""First-payment queries over accounts and the raw event log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions.dates import local_day_bounds
from ..functions.numeric import parse_decimal
from ..operators import horizons as hz
from ..operators import payers
from .events import INGEST_GAME_EVENTS_SQL, ingest_game_events
from .features import _AMOUNT, _BASE_CTES, events, main_accounts


def first_payment_curve(spark: SparkSession, data_dir: str, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Share of accounts that have paid by each day of age, per ad network, as observed by the end of ``as_of``."""
    accounts = main_accounts(spark, data_dir)
    paid = ingest_game_events(spark, data_dir).where(
        (F.col("event_name") == "order_pay") & F.coalesce("is_true", F.lit(True)) & (parse_decimal(F.col("net_amount")) > 0))
    hot = hz.event_hot_accounts(events(spark, data_dir), ["order_pay"])
    first = hz.aged(paid.select("account_id", "event_time"), accounts, "event_time", hot).groupBy("account_id").agg(F.min("age_day").alias("day"))
    return payers.first_payment_curve(accounts, first, F.lit(local_day_bounds(as_of, as_of)[1]).cast("timestamp_ntz"))


FIRST_PAYMENT_CURVE_SQL = f"""WITH {_BASE_CTES},
valid AS (
  SELECT account_id, event_time FROM ({INGEST_GAME_EVENTS_SQL})
  WHERE event_name = 'order_pay' AND coalesce(is_true, true) AND {_AMOUNT} > 0
),
first_paid AS (
  SELECT a.account_id, min(v.event_time) AS at FROM acc a JOIN valid v ON v.account_id = a.account_id AND v.event_time > a.register_time
  GROUP BY a.account_id
),
risk AS (
  SELECT a.media_source, CAST(d.day AS INTEGER) AS day, count(*) AS at_risk,
         count(*) FILTER (f.at < a.register_time + to_days(CAST(d.day + 1 AS INTEGER))) AS first_payers
  FROM acc a CROSS JOIN range(0, 101) d(day) LEFT JOIN first_paid f ON f.account_id = a.account_id
  WHERE a.register_time + to_days(CAST(d.day + 1 AS INTEGER)) <= TIMESTAMP '{config.AS_OF} 16:00:00'
    AND (f.at IS NULL OR f.at >= a.register_time + to_days(CAST(d.day AS INTEGER)))
  GROUP BY ALL
)
SELECT media_source, day, at_risk, first_payers,
       1 - product(1 - first_payers / at_risk) OVER (PARTITION BY media_source ORDER BY day) AS paid_share
FROM risk"""
