"""Skew-safe equi-join for a large fact table against a table unique on the key.

One account may own a large share of all events.  A plain sort-merge join would
send all of that account's rows to one task, and Spark's adaptive skew handling
does not split it when the join feeds an aggregation on the same key (splitting
would need another shuffle).  So hot keys are found first with an exact count
(a map-side-combined aggregation over the key column only) and joined
separately against a broadcast of just their own rows of the small side; the
rest goes through the ordinary shuffle join.  Results are the same rows either
way; only the physical path differs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def average_partition(spark: SparkSession) -> float:
    """The share of all rows that one shuffle partition holds on average."""
    return 1 / max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def hot_keys(facts: DataFrame, key: str, share: float | None = None) -> list:
    """Keys holding at least ``share`` of the rows (at most ``1/share`` keys), by default an average partition."""
    share = share or average_partition(facts.sparkSession)
    counts = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    rows = counts.where(F.col("_n") >= total * F.lit(share)).select(key).limit(int(1 / share) + 1).collect()
    return [r[0] for r in rows]


def join_split_hot(facts: DataFrame, dim: DataFrame, key: str, hot: list | None = None,
                   share: float | None = None, how: str = "inner") -> DataFrame:
    """Inner or left join of ``facts`` with ``dim`` (unique on ``key``), hot keys joined by broadcast.

    ``hot`` may be given to skip detection (e.g. when several joins share one fact table).
    """
    if how not in ("inner", "left"):
        raise ValueError("only inner and left joins keep every fact row on one side")
    if hot is None:
        hot = hot_keys(facts, key, share)
    if not hot:
        return facts.join(dim, key, how)
    is_hot = F.col(key).isin(hot)
    cold = F.col(key).isNull() | ~is_hot
    hot_part = facts.where(is_hot).join(F.broadcast(dim.where(is_hot)), key, how)
    cold_part = facts.where(cold).join(dim.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)
