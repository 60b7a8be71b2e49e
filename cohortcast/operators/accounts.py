"""Account selection: main-app accounts and their local cohort dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.dates import local_date, local_day_bounds


def account_cohorts(accounts: DataFrame, start=config.COHORT_START, end=config.COHORT_END,
                    app_id: str = config.MAIN_APP_ID, extra=()) -> DataFrame:
    """Main-app accounts registered on local dates ``start``..``end``, with their cohort date.

    The app id matches exactly; ``extra`` names more columns to keep.  The date range is applied to the raw
    registration timestamp (shifted bounds), so it reaches the Parquet scan.
    """
    lo, hi = local_day_bounds(start, end)
    main = accounts.where((F.col("bundle_id") == app_id) & F.col("register_time").isNotNull()
                          & (F.col("register_time") >= F.lit(lo).cast("timestamp_ntz"))
                          & (F.col("register_time") < F.lit(hi).cast("timestamp_ntz")))
    return main.select("account_id", "register_time", local_date("register_time").alias("cohort_date"),
                       "media_source", "campaign_id", *extra)


def sample_accounts(cohorts: DataFrame, n: int = 1000, seed: str = "42") -> DataFrame:
    """Exactly ``n`` accounts (all if fewer), ordered by md5(account_id || seed) then id.

    The order depends only on the ids and the seed, so the sample does not
    depend on row order or partitioning.  Spark plans this as a distributed
    top-k (each task keeps its own n best).
    """
    key = F.md5(F.concat(F.col("account_id"), F.lit(seed)))
    return cohorts.orderBy(key, F.col("account_id")).limit(n).select("account_id", "cohort_date")
