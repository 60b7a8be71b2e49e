"""When accounts pay for the first time, estimated with accounts that are only partly observed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import MICROS_PER_DAY, elapsed_micros, whole_units


def first_payment_curve(accounts: DataFrame, first_paid: DataFrame, end: Column, last_day: int = 100) -> DataFrame:
    """Share of accounts that have paid by each whole day of age, per ad network (Kaplan-Meier estimate).

    ``accounts`` has account_id, register_time and media_source (null for organic ones, a group of their
    own); ``first_paid`` has account_id and ``day``, the age in whole days at the first payment.  An
    account is at risk on the days that end by ``end``, up to its first payment, so young accounts count
    as far as they are observed.  Accounts are reduced to one row per network and day before the running
    sums.
    """
    seen = F.least(whole_units(elapsed_micros(F.col("register_time"), end), MICROS_PER_DAY) - 1, F.lit(last_day))
    left = accounts.join(first_paid.select("account_id", F.col("day").alias("paid")), "account_id", "left").withColumn("seen", seen).where("seen >= 0")
    left = left.groupBy("media_source", F.least("seen", "paid").cast("int").alias("day")).agg(
        F.count(F.lit(1)).alias("leaving"), F.count_if(F.col("paid") <= F.col("seen")).alias("first_payers"))
    days = left.groupBy("media_source").agg(F.max("day").alias("last")).select(
        "media_source", F.explode(F.sequence(F.lit(0), "last")).alias("day"), F.lit(0).alias("leaving"), F.lit(0).alias("first_payers"))
    daily = left.unionByName(days).groupBy("media_source", "day").agg(F.sum("leaving").alias("leaving"), F.sum("first_payers").alias("first_payers"))
    network = Window.partitionBy("media_source")
    at_risk = daily.withColumn("at_risk", F.sum("leaving").over(network.orderBy(F.desc("day"))))
    unpaid = F.product(1 - F.col("first_payers") / F.col("at_risk")).over(network.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("media_source", "day", "at_risk", "first_payers", (1 - unpaid).alias("paid_share"))
