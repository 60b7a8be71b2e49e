"""JSON-lines feature exports: one header line, then one JSON object per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def write_json_lines(df: DataFrame, path: str, header: str | None = None) -> None:
    """Write rows as JSON lines; ``header`` (default: the column names) is the first line of the first file."""
    spark = df.sparkSession
    header = header if header is not None else ",".join(df.columns)
    head = spark.createDataFrame([(header,)], "value string").coalesce(1)
    body = df.select(F.to_json(F.struct(*df.columns)).alias("value"))
    head.unionByName(body).write.mode("overwrite").text(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType, header: str | None = None):
    """(rows, skipped): rows parsed with the declared schema, and the number of malformed lines left out.

    A line is malformed if it is not a JSON object of the schema.  The header (default: the schema's
    column names) and blank lines are neither rows nor malformed.
    """
    header = header if header is not None else ",".join(schema.names)
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType(), True)])
    lines = spark.read.text(path).where((F.trim("value") != "") & (F.col("value") != header))
    parsed = lines.select(F.from_json("value", with_corrupt, {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}).alias("row")).select("row.*")
    skipped = parsed.where(F.col(CORRUPT).isNotNull()).count()
    return parsed.where(F.col(CORRUPT).isNull()).drop(CORRUPT), skipped
