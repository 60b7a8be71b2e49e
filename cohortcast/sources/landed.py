"""Landed feed files: JSON responses that wrap a record array, and CSV exports.

Feeds fetched from services land as JSON documents ``{"data": [{...}, ...]}``
(one per file); exports land as CSV with a header.  Both are read with a
declared schema into the same flat tables the ``ingest_*`` functions take.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_landed_json(spark: SparkSession, path: str, record_schema: T.StructType, field: str = "data") -> DataFrame:
    """Records of every landed JSON document under ``path``, unpacked from its ``field`` array.

    Documents that do not parse are dropped (and counted by ``malformed_documents``).
    """
    envelope = T.StructType([T.StructField(field, T.ArrayType(record_schema), True)])
    docs = spark.read.schema(envelope).option("multiLine", True).option("mode", "DROPMALFORMED").json(path)
    return docs.select(F.inline(F.col(field)))


def malformed_documents(spark: SparkSession, path: str, field: str = "data") -> int:
    """Number of landed documents under ``path`` that do not parse as JSON."""
    schema = T.StructType([T.StructField(field, T.StringType(), True), T.StructField("_corrupt", T.StringType(), True)])
    raw = spark.read.schema(schema).option("multiLine", True).option("mode", "PERMISSIVE") \
        .option("columnNameOfCorruptRecord", "_corrupt").json(path)
    return raw.where(F.col(field).isNull() & F.col("_corrupt").isNotNull()).count()


def read_landed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV export with a header, each value in the declared column of its name.

    Cells that do not fit their type and columns that the export lacks are null; columns that are not
    declared are left out.  Files of one export must agree on their header, else reading fails.
    """
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    declared = {f.name: f for f in schema.fields}
    landed = T.StructType([declared.get(c, T.StructField(c, T.StringType())) for c in reader.csv(path).columns])
    rows = reader.option("enforceSchema", False).schema(landed).csv(path)
    return rows.select(*[F.col(f"`{f.name}`") if f.name in landed.names else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
