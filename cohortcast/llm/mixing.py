"""Mix sources to target weights: budgets flow down a tree, and each leaf gives a prefix of seeded epochs.

A token budget is split among the top nodes by weight, then among their children, and so on.  A node
cannot take more than it holds in all its epochs; what it lacks goes to its siblings by their
weights, and only what all of them together cannot take goes to the parent's siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

_BUCKET_BITS = 12


def path(levels: list[Column]) -> Column:
    """The node of a document as an array of names from the top down; a missing name is an empty one."""
    return F.array(*[F.coalesce(level.cast("string"), F.lit("")) for level in levels])


def allocate(leaves: DataFrame, depth: int, weights: dict[tuple, float], budget: float | None,
             max_epochs: int) -> DataFrame:
    """``leaves`` (path, tokens) with the column ``target``, the tokens each leaf is to give.

    ``weights`` holds the weight of nodes among their siblings by path.  A node without a weight keeps
    its natural share: it weighs as much per token as its listed siblings together.  Where no sibling has
    a weight, all weigh the same.  Among siblings in order of capacity per weight, each one's fair level is what is left of the budget
    after all before it were filled, per weight left; the highest of these levels is the common one
    at which the siblings together take the whole budget.
    """
    given = F.create_map(*[x for names, weight in weights.items() for x in (F.lit("\x1f".join(names)), F.lit(float(weight)))]) \
        if weights else F.create_map().cast("map<string,double>")
    nodes = leaves.withColumn("capacity", F.col("tokens") * float(max_epochs)).withColumn(
        "target", F.lit(budget).cast("double") if budget is not None else F.sum("tokens").over(Window.partitionBy(F.lit(0))).cast("double"))
    for level in range(1, depth + 1):
        node, parent = F.slice("path", 1, level), F.slice("path", 1, level - 1) if level > 1 else F.lit(0)
        own = nodes.groupBy(node.alias("node")).agg(F.sum("capacity").alias("held"), F.first("target").alias("given"))
        above = F.slice("node", 1, level - 1) if level > 1 else F.lit(0)
        siblings = Window.partitionBy(above)
        own = own.withColumn("listed", F.try_element_at(given, F.array_join("node", "\x1f")))
        per_token = F.sum("listed").over(siblings) / F.sum(F.when(F.col("listed").isNotNull(), F.col("held"))).over(siblings)
        own = own.withColumn("weight", F.coalesce("listed", F.col("held") * per_token, F.lit(1.0)))
        before = siblings.orderBy(F.try_divide("held", "weight").asc_nulls_last(), "node").rowsBetween(
            Window.unboundedPreceding, -1)
        left = F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
        fair = F.when(left > 1e-12, (F.col("given") - F.coalesce(F.sum("held").over(before), F.lit(0.0))) / left)
        own = own.withColumn("fair", fair).withColumn("common", F.coalesce(F.max("fair").over(siblings), F.lit(0.0)))
        own = own.select("node", F.least("held", F.greatest(F.col("common") * F.col("weight"), F.lit(0.0))).alias("share"))
        nodes = nodes.join(own, node == F.col("node")).drop("node", "target").withColumnRenamed("share", "target")
    return nodes.drop("capacity")


def mix_sources(docs: DataFrame, levels: list[Column], weights: dict[tuple, float], tokens: Column,
                budget: float | None = None, max_epochs: int = 4, seed: int = 0, text: str = "text") -> DataFrame:
    """The selected rows of ``docs`` with ``n_tokens`` and ``epochs``, how often the mixture repeats them.

    ``levels`` are the tree's names per document from the top down; see ``allocate`` for ``weights``; ``budget`` is the size of the
    mixture in tokens, by default that of ``docs``.  A leaf gives whole epochs and then the start of
    one more: its documents in an order drawn from ``seed``, as long as they fit.  Rows that repeat
    one another are equal in that order and stay or go together.  Rows without tokens (null or empty
    texts) are left out; existing columns of the two names are replaced; an empty table stays empty.

    The place where a leaf's last epoch ends is found from token sums per slice of the order, and
    only the documents of one slice are sorted, so a source of any size is spread over many tasks.
    """
    names = [c for c in docs.columns if c.lower() not in ("n_tokens", "epochs")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), path(levels).alias("path"),
                       F.coalesce(tokens, F.lit(0)).cast("long").alias("n_tokens"),
                       F.xxhash64(F.lit(seed), F.col(text), *levels).alias("key")).where("n_tokens > 0")
    drawn = stored(rows.select("path", "n_tokens", "key"), "mixing")
    leaves = allocate(drawn.groupBy("path").agg(F.sum("n_tokens").alias("tokens")), len(levels), weights, budget, max_epochs)
    leaves = stored(leaves.select(
        F.col("path").alias("leaf"), F.floor(F.col("target") / F.col("tokens") + 1e-9).alias("whole"),
        (F.col("target") - F.floor(F.col("target") / F.col("tokens") + 1e-9) * F.col("tokens")).alias("rest")), "mixing")
    order = F.shiftrightunsigned(F.xxhash64("key", "whole"), 1)
    slice_of = F.shiftright(F.col("order"), 63 - _BUCKET_BITS)
    last = drawn.join(leaves, F.col("path") == F.col("leaf")).withColumn("order", order).withColumn("slice", slice_of)
    upto = Window.partitionBy("leaf").orderBy("slice")
    ends = (last.groupBy("leaf", "slice").agg(F.sum("n_tokens").alias("held"), F.first("rest").alias("rest"))
            .withColumn("upto", F.sum("held").over(upto)).where(F.col("upto") > F.col("rest"))
            .groupBy("leaf").agg(F.min(F.struct("slice", (F.col("upto") - F.col("held")).alias("before"))).alias("end"))
            .select(F.col("leaf").alias("of"), F.col("end.slice").alias("end"), F.col("end.before").alias("before")))
    inside = last.join(ends, (F.col("leaf") == F.col("of")) & (F.col("slice") == F.col("end")))
    fits = F.col("before") + F.sum("n_tokens").over(Window.partitionBy("leaf").orderBy("order")) <= F.col("rest")
    cuts = (inside.withColumn("fits", fits).groupBy("leaf").agg(
        F.max(F.when(F.col("fits"), F.col("order"))).alias("cut"), F.first("end").alias("end"))
        .select(F.col("leaf").alias("of"), F.coalesce("cut", F.shiftleft(F.col("end").cast("long"), 63 - _BUCKET_BITS) - 1).alias("cut")))
    plan = stored(leaves.join(cuts, F.col("leaf") == F.col("of"), "left").select("leaf", "whole", "cut"), "mixing")
    chosen = rows.join(plan, F.col("path") == F.col("leaf")).withColumn(
        "epochs", (F.col("whole") + F.when(F.col("cut").isNull() | (order <= F.col("cut")), 1).otherwise(0)).cast("int"))
    return chosen.where("epochs > 0").select("row.*", "n_tokens", "epochs")
