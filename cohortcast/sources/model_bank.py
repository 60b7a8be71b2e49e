"""Stored linear model banks: one row per (bank, available_day, target_day) with named coefficients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import LTV_MODEL_BANK

KEYS = ("bank", "available_day", "target_day")


def model_problem() -> F.Column:
    """Why a stored model is unusable, or null when it is valid."""
    feats, coefs = F.col("features"), F.col("coefficients")
    return (F.when(feats.isNull() | coefs.isNull() | F.col("intercept").isNull(), F.lit("null value"))
            .when(F.size(feats) != F.size(coefs), F.lit("features and coefficients differ in length"))
            .when(F.exists(feats, lambda x: x.isNull()) | F.exists(coefs, lambda x: x.isNull()), F.lit("null value"))
            .when(F.size(F.array_distinct(feats)) != F.size(feats), F.lit("repeated feature name")))


def validate_bank(bank: DataFrame):
    """(valid models, invalid models with ``reason``); exact repeated rows count once."""
    tagged = bank.distinct().withColumn("reason", model_problem())
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def bank_terms(valid: DataFrame) -> DataFrame:
    """One row per model coefficient: position from 1, feature name, coefficient, repeated intercept."""
    z = valid.select(*KEYS, "intercept", F.posexplode(F.arrays_zip("features", "coefficients")).alias("pos", "z"))
    return z.select(*KEYS, (F.col("pos") + 1).cast("int").alias("position"), F.col("z.features").alias("feature"),
                    F.col("z.coefficients").alias("coefficient"), "intercept")


def terms_to_models(terms: DataFrame) -> DataFrame:
    """Inverse of ``bank_terms``: arrays rebuilt in position order (a model has few terms)."""
    g = terms.groupBy(*KEYS).agg(F.array_sort(F.collect_list(F.struct("position", "feature", "coefficient"))).alias("t"),
                                 F.first("intercept").alias("intercept"))
    return g.select(*KEYS, F.col("t.feature").alias("features"), F.col("t.coefficient").alias("coefficients"),
                    "intercept")


def store_bank(models: DataFrame, path: str) -> None:
    """Store models partitioned by bank; rewriting a bank replaces only that bank."""
    (models.select(*[f.name for f in LTV_MODEL_BANK.fields]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bank").parquet(path))


def read_bank(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LTV_MODEL_BANK).parquet(path).select(*[f.name for f in LTV_MODEL_BANK.fields])
