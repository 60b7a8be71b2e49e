"""Boilerplate lines per site: drop the lines that stand on too large a share of a site's pages.

Pages are counted by their whole text: exact copies of one page count once, so a page that was
crawled a thousand times does not turn its own text into boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, host: str = "source", text: str = "text", ratio: float = 0.05,
                      min_pages: int = 5) -> DataFrame:
    """One row per host with boilerplate: ``host`` and ``lines``, the hashes of its boilerplate lines.

    A line is boilerplate if more than ``ratio`` of the host's pages, and at least ``min_pages``,
    hold it.  A host has at most (lines per page / ``ratio``) such lines, however many pages it has.
    """
    trimmed = F.filter(F.transform(_lines(F.col(text)), lambda line: F.trim(line)), lambda line: line != "")
    pages = docs.select(F.col(host).alias("host"), trimmed.alias("lines")).where(F.size("lines") > 0).select(
        "host", F.xxhash64("lines").alias("body"),
        F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line))).alias("lines"))
    totals = pages.select("host", "body").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    return (pages.select("host", "body", F.explode("lines").alias("line")).distinct()
            .groupBy("host", "line").agg(F.count(F.lit(1)).alias("held"))
            .where(F.col("held") >= min_pages)
            .join(totals.withColumnRenamed("host", "of"), F.col("host").eqNullSafe(F.col("of")))
            .where(F.col("held") > ratio * F.col("pages"))
            .groupBy("host").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(docs: DataFrame, host: str = "source", text: str = "text", ratio: float = 0.05,
                     min_pages: int = 5) -> DataFrame:
    """``docs`` without the boilerplate lines of their host, and the column ``n_dropped_lines``.

    Lines are compared without the spaces around them.  Documents without a host form one site.
    Null texts stay null, a text of boilerplate alone becomes empty, repeated rows are treated
    alike, and an existing column ``n_dropped_lines`` is replaced.
    """
    found = stored(boilerplate_lines(docs, host, text, ratio, min_pages), "boilerplate")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "n_dropped_lines"]).alias("row")
    joined = docs.select(row).join(found, F.col(f"row.`{host}`").eqNullSafe(F.col("host")), "left")
    lines = _lines(F.col(f"row.`{text}`"))
    kept = F.when(F.col("lines").isNull(), lines).otherwise(
        F.filter(lines, lambda line: ~F.array_contains("lines", _key(line))))
    cleaned = F.when(F.col(f"row.`{text}`").isNotNull(), F.array_join("kept", "\n"))
    return joined.select("row", lines.alias("all"), kept.alias("kept")).select(
        *[(cleaned if c == text else F.col(f"row.`{c}`")).alias(c) for c in docs.columns if c.lower() != "n_dropped_lines"],
        (F.size("all") - F.size("kept")).cast("long").alias("n_dropped_lines"))
