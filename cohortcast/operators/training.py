"""Training jobs: model banks, cross-validated grid searches, leaderboards and propensity models.

All fits go through ``huber.fit_huber``: every model of a bank or grid shares
each pass over the cached training rows.  The account bank keeps one row per
distinct account and reads the rows of all its models off it during the pass.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config
from ..session import stored
from .huber import HuberModel, fit_huber
from .modeling import merged_training_accounts, pair_layout
from .reported import regression_metrics


#: Rows that are worth a task of their own in each of the many short jobs that grow trees.
TREE_ROWS_PER_TASK = 20_000


def _model_id_expr(keys: list, cols) -> F.Column:
    """Integer model id from the key columns, via a literal map (one entry per model)."""
    key = F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
    m = F.create_map(*[x for i, k in enumerate(keys) for x in (F.lit("|".join(str(v) for v in k)), F.lit(i))])
    return F.element_at(m, key)


def fit_bank(spark: SparkSession, rows: DataFrame, key_cols, keys: list, features, label: str,
             alpha: float, epsilon: float, weight: str | None = None, min_rows: int = 30, bank: str = "user"):
    """One Huber model per key (e.g. (available_day, target_day)); see ``bank_tables`` for the result."""
    data = rows.select(_model_id_expr(keys, key_cols).alias("model"),
                       F.array(*[F.col(f).cast("double") for f in features]).alias("x"),
                       F.col(label).alias("y"), (F.col(weight) if weight else F.lit(1.0)).alias("w")) \
        .where(F.col("model").isNotNull())
    fits = fit_huber(spark, data, len(features), {i: (alpha, epsilon) for i in range(len(keys))}, min_rows=min_rows)
    return bank_tables(spark, fits, key_cols, keys, features, min_rows, bank)


def fit_account_bank(spark: SparkSession, features: DataFrame, pairs: list, as_of, alpha: float, epsilon: float, min_rows: int = 30):
    """The account bank: one Huber model per (available_day, target_day), read off one row per distinct account.

    See ``bank_tables`` for the result.
    """
    fits = fit_huber(spark, merged_training_accounts(features, as_of, pairs), len(config.BANK_FEATURES),
                     {i: (alpha, epsilon) for i in range(len(pairs))}, min_rows=min_rows, layout=pair_layout(pairs))
    return bank_tables(spark, fits, ["available_day", "target_day"], pairs, config.BANK_FEATURES, min_rows, "user")


def bank_tables(spark: SparkSession, fits: dict, key_cols, keys: list, features, min_rows: int, bank: str):
    """(models, unfitted): the fits in the stored-bank layout (bank, keys, features, coefficients, intercept,
    scale, objective, rows), and the keys left unfitted with the reason."""
    out, missing = [], []
    for i, k in enumerate(keys):
        f = fits.get(i)
        if f is None:
            missing.append((*[int(v) for v in k], "fewer than %d rows" % min_rows))
            continue
        out.append((bank, *[int(v) for v in k], list(features), [float(c) for c in f.coefficients], f.intercept,
                    f.scale, f.objective, int(f.rows), bool(f.converged)))
    key_schema = ", ".join(f"{c} int" for c in key_cols)
    models = spark.createDataFrame(out, f"bank string, {key_schema}, features array<string>, "
                                        "coefficients array<double>, intercept double, scale double, "
                                        "objective double, rows long, converged boolean")
    unfitted = spark.createDataFrame(missing, f"{key_schema}, reason string")
    return models, unfitted


def bank_terms_long(models: DataFrame, key_cols) -> DataFrame:
    """(keys, term, value): one row per feature coefficient plus the intercept."""
    z = models.select(*key_cols, F.inline(F.arrays_zip(F.col("features").alias("term"),
                                                      F.col("coefficients").alias("value"))))
    ic = models.select(*key_cols, F.lit("intercept").alias("term"), F.col("intercept").alias("value"))
    return z.unionByName(ic)


def split_scaled(rows: DataFrame, features, fold_col: str = "fold", folds=(1, 2, 3)) -> DataFrame:
    """Rows repeated once per validation split, features z-scored with that split's training rows.

    Rows with a column ``split`` are taken as repeated already, as where features differ by split.

    Split k holds out fold k; its statistics (mean and population deviation,
    zero spread as 1) come from the other folds only.
    """
    rep = rows if "split" in rows.columns else rows.withColumn("split", F.explode(F.array(*[F.lit(k) for k in folds])))
    stats = rep.where(F.col(fold_col) != F.col("split")).groupBy("split").agg(
        *[F.avg(c).alias(f"_m_{c}") for c in features], *[F.stddev_pop(c).alias(f"_s_{c}") for c in features])
    j = rep.join(F.broadcast(stats), "split")
    scaled = {c: (F.col(c) - F.col(f"_m_{c}")) / F.when(F.col(f"_s_{c}").isNull() | (F.col(f"_s_{c}") == 0), 1.0)
              .otherwise(F.col(f"_s_{c}")) for c in features}
    return j.withColumns(scaled).drop(*[f"_m_{c}" for c in features], *[f"_s_{c}" for c in features])


def grid_search(spark: SparkSession, rows: DataFrame, feature_sets: dict, alphas, epsilons, label: str,
                fold_col: str = "fold", folds=(1, 2, 3), weight: str | None = None, scale_features=None) -> DataFrame:
    """Cross-validated Huber grid: one metrics row per (alpha, epsilon, feature set, held-out fold).

    ``rows`` must already carry every feature of every set.  ``scale_features``
    are z-scored per split with training-fold statistics; others stay raw.  All
    configurations, folds and feature sets are fitted together on one copy of
    the rows per split.  Every configuration and fold has its row; where too few
    rows are left to fit, its metrics are null.
    """
    alphas = list(dict.fromkeys(alphas))
    epsilons = list(dict.fromkeys(epsilons))
    all_feats = list(dict.fromkeys(f for fs in feature_sets.values() for f in fs))
    set_names = list(feature_sets)
    configs = [(a, e, k, sn) for sn in set_names for a in alphas for e in epsilons for k in folds]
    params = {i: (a, e) for i, (a, e, _, _) in enumerate(configs)}
    members = {i: (k, [f in feature_sets[sn] for f in all_feats]) for i, (_, _, k, sn) in enumerate(configs)}
    features = F.array(*[F.col(f).cast("double") for f in all_feats])

    used = [fold_col, label, *([weight] if weight else []), *(["split"] if "split" in rows.columns else []), *all_feats]
    scaled = split_scaled(rows.select(*dict.fromkeys(used)), list(scale_features if scale_features is not None else all_feats), fold_col, folds)
    # The metrics are worked out when they are read; kept in files, the rows are there without being made again.
    scaled = stored(scaled, "scaled-rows")
    train = scaled.where(F.col(fold_col) != F.col("split")).select(
        F.col("split").alias("model"), features.alias("x"), F.col(label).alias("y"),
        (F.col(weight) if weight else F.lit(1.0)).alias("w"))
    fits = fit_huber(spark, train, len(all_feats), params, min_rows=len(all_feats) + 2, members=members)
    unfitted = HuberModel(None, None, None, None, 0, 0.0, False)
    coef_rows = [(i, k, float(a), float(e), sn, f.intercept, f.coefficients, f.objective, f.converged, int(f.rows))
                 for i, (a, e, k, sn) in enumerate(configs) for f in [fits.get(i, unfitted)]]
    coefs = spark.createDataFrame(coef_rows, "model int, split int, alpha double, epsilon double, "
                                             "feature_set string, intercept double, "
                                             "coefficients array<double>, objective double, "
                                             "converged boolean, n_train long")
    test = scaled.where(F.col(fold_col) == F.col("split")).select("split", features.alias("x"), F.col(label).alias("y"))
    scored = test.join(F.broadcast(coefs.where("intercept is not null")), "split").withColumn(
        "pred", F.aggregate(F.zip_with("x", "coefficients", lambda a, b: a * b), F.col("intercept"),
                            lambda acc, v: acc + v))
    metrics = regression_metrics(scored, keys=("model",), label="y", pred="pred")
    out = (coefs.drop("coefficients", "intercept").join(metrics, "model", "left")
           .withColumnRenamed("split", "fold").withColumnRenamed("n", "n_test"))
    return out.select("alpha", "epsilon", "feature_set", F.col("fold").cast("int"), "n_train",
                      F.col("n_test").cast("long"), "mae", "r2", "rel_mae", "objective", "converged")


def leaderboard(results: DataFrame, metric: str = "rel_mae", descending: bool = True) -> DataFrame:
    """Mean metrics per configuration over folds, ranked; rank 1 is the winner, ties broken by the parameters."""
    g = results.groupBy("alpha", "epsilon", "feature_set").agg(
        F.count(F.lit(1)).alias("folds"), F.avg("mae").alias("mae"), F.avg("r2").alias("r2"),
        F.avg("rel_mae").alias("rel_mae"))
    order = F.col(metric).desc_nulls_last() if descending else F.col(metric).asc_nulls_last()
    w = Window.orderBy(order, "alpha", "epsilon", "feature_set")
    return g.withColumn("rank", F.row_number().over(w).cast("int"))


def top_fits(results: DataFrame, n_latest: int = 10, n_overall: int = 5) -> DataFrame:
    """Lowest-MAE fits: ``n_latest`` in the latest fold and ``n_overall`` over all folds."""
    order = [F.col("mae").asc_nulls_last(), "alpha", "epsilon", "feature_set", "fold"]
    latest = results.where(F.col("fold") == results.agg(F.max("fold")).scalar()).orderBy(*order).limit(n_latest) \
        .withColumn("scope", F.lit("latest_fold"))
    overall = results.orderBy(*order).limit(n_overall).withColumn("scope", F.lit("overall"))
    both = latest.unionByName(overall)
    w = Window.partitionBy("scope").orderBy(*order)
    return both.withColumn("rank", F.row_number().over(w).cast("int"))


def interaction_names(columns):
    return [f"{a}_times_{b}" for a, b in combinations(columns, 2)]


def tree_propensity(train: DataFrame, score: DataFrame, features, label_expr: F.Column, out_col: str,
                    kind: str = "gbt", seed: int = 42, **params) -> DataFrame:
    """Probability of ``label_expr`` from a boosted-tree ('gbt') or decision-tree ('tree') classifier.

    Fitted on ``train`` only and applied to ``score``.  With a single class in
    the training rows, the probability is that class's constant share.
    """
    from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    lab = train.select(*features, label_expr.cast("double").alias("_label"))
    classes = lab.agg(F.countDistinct("_label"), F.avg("_label"), F.count(F.lit(1))).first()
    if classes[0] < 2:
        return score.withColumn(out_col, F.lit(float(classes[1] or 0.0)))
    lab = lab.coalesce(-(-classes[2] // TREE_ROWS_PER_TASK))
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="keep")
    if kind == "gbt":
        clf = GBTClassifier(featuresCol="_features", labelCol="_label", seed=seed,
                            maxIter=params.get("max_iter", 20), maxDepth=params.get("max_depth", 3))
    else:
        clf = DecisionTreeClassifier(featuresCol="_features", labelCol="_label", seed=seed,
                                     maxDepth=params.get("max_depth", 30),
                                     minInstancesPerNode=params.get("min_instances", 1500))
    model = clf.fit(assembler.transform(lab))
    scored = model.transform(assembler.transform(score))
    return scored.withColumn(out_col, vector_to_array("probability")[1]).drop("_features", "rawPrediction",
                                                                              "probability", "prediction")
