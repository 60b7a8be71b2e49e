"""Invented documents with every awkward case: nulls, empty and very long texts, ties, repeated rows, clashing names."""

from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string"
LONG = "word " * 200_000 + "x" * 300_000
ROWS = [
    (1, "The first text has a few words.\nAnd a second line of its own.", "en", "a1"),
    (1, "The first text has a few words.\nAnd a second line of its own.", "en", "a1"),
    (2, None, "en", "a1"), (3, "", None, None), (None, "No id here, but text.", "de", "a2"), (None, None, None, None),
    (4, " \t\n\r\n ", "en", "a2"), (5, "...!!!", "en", "a2"), (6, LONG, "fr", "a12"), (7, "é\U0001F600 ü\n\nß", "de", "a12"),
    (8, "The first text has a few words.\nAnd a second line of its own.", "en", "a1"),
]
#: Names that the operators use for results or on the way.
CLASHES = ("row", "body", "key", "id", "node", "path", "lines", "host", "all", "kept", "leaf", "of", "n_tokens", "epochs",
           "quality", "leaks", "sections", "personal_data", "component", "class_id", "html", "n_chars", "word", "label")


def odd_documents(spark, clashing=True):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    return docs.withColumns({c: F.lit("other") for c in CLASHES}) if clashing else docs


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
