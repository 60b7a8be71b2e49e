"""Queries over a folder of Parquet tables: each applies one operator to a whole table.

The tables are ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``labels`` (doc_id, quality, toxic).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (decontamination, html_text, line_dedup, lm_scoring, mixing, near_duplicates, personal_data,
               quality_rules, token_counts, toxicity)
from ..session import stored
from ..sources.tables import table_path

#: Shares of the training mixture by domain and by language within a domain; sources share evenly.
MIXTURE = {("web",): 0.6, ("reference",): 0.4,
           **{(domain, lang): share for domain in ("web", "reference")
              for lang, share in (("en", 0.55), ("de", 0.15), ("fr", 0.15), ("es", 0.15))}}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss difference of every document between a model of good documents and one of all documents."""
    labels = read(spark, data_dir, "labels").groupBy("doc_id").agg(
        (F.min("quality") == 1).alias("good"), (F.max("toxic") == 0).alias("clean"))
    docs = read(spark, data_dir, "documents").select("doc_id", "text").join(labels.hint("merge"), "doc_id", "left")
    return lm_scoring.cross_entropy_difference(docs, F.col("good") & F.col("clean")).select(
        "doc_id", "n_scored_words", "target_loss", "background_loss", "loss_difference")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_main_text(read(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, read(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id", F.col("leak.item").alias("item_id"), "leak.question_overlap", "leak.answer_overlap")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document, with a digest of the base kinds' spans."""
    found = personal_data.find_personal_data(read(spark, data_dir, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")
    of = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    base = F.filter(spans, lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    return found.select("doc_id", *[of(kind).alias(f"n_{kind}") for kind in personal_data.BASE_KINDS],
                        F.sha2(personal_data.joined_spans(base), 256).alias("base_sha256"),
                        personal_data.joined_spans(spans).alias("spans"),
                        F.transform(spans, lambda s: s["score"]).alias("scores"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    docs = read(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_classes(docs).select("doc_id", "class_id", "class_size")


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document and of each of its sections."""
    return token_counts.count_section_tokens(read(spark, data_dir, "documents")).select("doc_id", "n_tokens", "sections")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document, the hard limits' result and the label model's verdict."""
    rated = quality_rules.rate_quality(read(spark, data_dir, "documents").select("doc_id", "text"))
    return rated.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")])


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    cleaned = line_dedup.drop_boilerplate(read(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "n_dropped_lines")


def domain_of(source: Column) -> Column:
    """Sources numbered 10 and up are reference works; all others count as web."""
    return F.when(F.regexp_extract(F.coalesce(source, F.lit("")), r"(\d{2,})$", 1) != "", "reference").otherwise("web")


def mix_documents(docs: DataFrame) -> DataFrame:
    """Documents of the training mixture, as many tokens as ``docs`` has, with their number of epochs.

    Tokens are those of the tokenizer, which encodes each document once; the counts are stored with the documents.
    """
    counted = stored(token_counts.count_section_tokens(docs).drop("sections"), "counted")
    return mixing.mix_sources(counted, [domain_of(F.col("source")), F.col("lang"), F.col("source")], MIXTURE, tokens=F.col("n_tokens"))


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of the training mixture and how often each is repeated."""
    return mix_documents(read(spark, data_dir, "documents")).select("doc_id", "lang", "source", "n_tokens", "epochs")


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected toxicity severity of every document, by a model fitted on the labelled ones."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.score_severity(docs, toxicity.fit_severity(docs, read(spark, data_dir, "labels"))).drop("text")
