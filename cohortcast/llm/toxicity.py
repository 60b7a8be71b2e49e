"""Toxicity severity by cumulative-link ordinal regression on sparse word features.

One weight vector serves every grade: a text's score is the sum of its words' weights, and ordered
thresholds cut the score into grades.  P(grade > k) = sigmoid(score - threshold k), so the expected
severity is the sum of these probabilities.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .text import ALPHANUMERIC, blocks, hash_spans, spans

GRADES = ("none", "mild", "moderate", "severe")


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(rows, word hashes) of the distinct lower-case words of each text, by row."""
    rows, words, first = [], [], 0
    for data, offsets in blocks(texts, lower=True):
        starts, ends, row = spans(data, offsets, ALPHANUMERIC)
        hashes = hash_spans(data, starts, ends)
        order = np.lexsort((hashes, row))
        row, hashes = row[order], hashes[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
        rows.append(row[new] + first)
        words.append(hashes[new])
        first += len(offsets) - 1
    return (np.concatenate(rows), np.concatenate(words)) if rows else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def telling_words(rows: np.ndarray, words: np.ndarray, toxic: np.ndarray, least_z: float = 4.0,
                  least_texts: int = 5) -> np.ndarray:
    """Words (sorted hashes) whose share of toxic texts differs clearly from their share of other texts.

    The measure is the z value of the difference of two proportions.
    """
    known, index = np.unique(words, return_inverse=True)
    n_bad, n_good = max(1, toxic.sum()), max(1, (~toxic).sum())
    bad = np.bincount(index, toxic[rows], len(known))
    good = np.bincount(index, ~toxic[rows], len(known))
    pooled = (bad + good) / (n_bad + n_good)
    spread = np.sqrt(np.maximum(pooled * (1 - pooled), 1e-12) * (1 / n_bad + 1 / n_good))
    return known[(np.abs(bad / n_bad - good / n_good) > least_z * spread) & (bad + good >= least_texts)]


def spread_grades(rows: np.ndarray, index: np.ndarray, toxic: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """Grades 0 to 3 for yes-or-no labels: toxic texts are graded by how many clearly toxic words they use."""
    strong = np.bincount(rows[rate[index] > 0.5], minlength=len(toxic))
    return np.where(toxic, 1 + (strong >= 2) + (strong >= 4), 0)


def fit_ordinal(rows: np.ndarray, index: np.ndarray, grades: np.ndarray, n_features: int, penalty: float = 0.05,
                passes: int = 400, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """(weights, increasing thresholds) that maximise the penalised likelihood of the grades (Adam steps)."""
    top = int(grades.max(initial=1))
    share = [np.clip((grades > k).mean() if len(grades) else 0.5, 1e-4, 1 - 1e-4) for k in range(top)]
    first = np.log1p(-np.array(share)) - np.log(share)
    # thresholds are the first one plus positive steps, so they stay in order
    values = np.concatenate((np.zeros(n_features), first[:1], np.log(np.maximum(np.diff(first), 0.1))))
    mean, square = np.zeros_like(values), np.zeros_like(values)
    n, at = max(1, len(grades)), np.arange(len(grades))
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -500, 500)))
    for step in range(1, passes + 1):
        weights, steps = values[:n_features], np.exp(values[n_features + 1:])
        cuts = values[n_features] + np.concatenate(([0.0], np.cumsum(steps)))
        above = sigmoid(np.bincount(rows, weights[index], len(grades))[:, None] - cuts)  # P(grade > k)
        full = np.hstack((np.ones((len(grades), 1)), above, np.zeros((len(grades), 1))))
        slope = full * (1 - full)
        likely = np.maximum(full[at, grades] - full[at, grades + 1], 1e-12)
        of_score = -(slope[at, grades] - slope[at, grades + 1]) / likely
        of_cut = np.zeros_like(full)
        np.add.at(of_cut, (at, grades), slope[at, grades] / likely)
        np.add.at(of_cut, (at, grades + 1), -slope[at, grades + 1] / likely)
        of_cut = of_cut[:, 1:-1].sum(0)
        slopes = np.concatenate((np.bincount(index, of_score[rows], n_features) + penalty * weights, [of_cut.sum()],
                                 np.cumsum(of_cut[::-1])[::-1][1:] * steps)) / n
        mean = 0.9 * mean + 0.1 * slopes
        square = 0.999 * square + 0.001 * slopes**2
        values = values - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return values[:n_features], values[n_features] + np.concatenate(([0.0], np.cumsum(np.exp(values[n_features + 1:]))))


def fit_severity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
                 max_rows: int = 20_000, penalty: float = 0.05) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word hashes, weights, thresholds) fitted on about ``max_rows`` labelled documents, drawn by a hash of their id.

    ``label`` holds grades from 0 up, or only 0 and 1: then toxic texts are graded by how many clearly
    toxic words they use.  Rows of ``labels`` without an id or a label are left out; of several labels
    for one id the highest counts.  The sample's ids are few enough to broadcast, so no text is
    shuffled but the sample's.  The model has one weight per telling word of the sample.
    """
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).where(
        "id is not null and label is not null").groupBy("id").agg(F.max("label").alias("label"))
    share = min(1.0, max_rows / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < round(share * 1_000_000))
    sample = docs.select(F.col(doc_id).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(
        F.broadcast(drawn), F.col("doc") == F.col("id")).select("text", "label")

    def fit(table: pa.Table) -> pa.Table:
        grades = table["label"].to_numpy().astype(np.int64)
        of, words = word_features(table["text"])
        known = telling_words(of, words, grades > 0)
        index = np.searchsorted(known, words)
        found = (index < len(known)) & (known[np.minimum(index, len(known) - 1)] == words) if len(known) else index < 0
        of, index = of[found], index[found]
        if grades.max(initial=0) <= 1:
            held = np.bincount(index, minlength=len(known))
            bad = np.bincount(index, (grades > 0)[of], len(known))
            grades = spread_grades(of, index, grades > 0, bad / np.maximum(held, 1))
        weights, cuts = fit_ordinal(of, index, grades, len(known), penalty)
        return pa.table({"word": pa.array([*known.view(np.int64), *range(len(cuts))], pa.int64()),
                         "value": pa.array([*weights, *cuts], pa.float64()),
                         "is_threshold": pa.array([False] * len(weights) + [True] * len(cuts))})

    model = sample.withColumn("all", F.lit(0)).groupBy("all").applyInArrow(fit, "word bigint, value double, is_threshold boolean").toPandas()
    cuts = model[model.is_threshold].sort_values("word").value.to_numpy()
    words = model[~model.is_threshold]
    known = words.word.to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(known)
    return known[order], words.value.to_numpy()[order], cuts if len(cuts) else np.array([np.inf])


def score_severity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, np.ndarray], text: str = "text",
                   threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``expected_severity``, ``severity`` (the likeliest grade's name), ``p_toxic`` and ``is_toxic``.

    A text is toxic if the probability of any grade above "none" reaches ``threshold``.  Null and
    empty texts have no words and get the score of such a text; existing columns of these names are
    replaced.
    """
    known, weights, cuts = model

    @arrow_udf("struct<expected:double,grade:int,toxic:double>")
    def scored(texts: pa.Array) -> pa.Array:
        of, words = word_features(texts)
        index = np.minimum(np.searchsorted(known, words), max(0, len(known) - 1))
        found = known[index] == words if len(known) else np.zeros(len(words), bool)
        score = np.bincount(of[found], weights[index[found]], len(texts)) if len(known) else np.zeros(len(texts))
        above = 1 / (1 + np.exp(-np.clip(score[:, None] - cuts, -500, 500)))
        edges = np.hstack((np.ones((len(texts), 1)), above, np.zeros((len(texts), 1))))
        grade = np.argmax(edges[:, :-1] - edges[:, 1:], axis=1)
        return pa.StructArray.from_arrays([pa.array(above.sum(1)), pa.array(grade.astype(np.int32)), pa.array(above[:, 0])],
                                          ["expected", "grade", "toxic"])

    name = F.element_at(F.array(*[F.lit(g) for g in GRADES]), F.least(F.col("_severity.grade") + 1, F.lit(len(GRADES))))
    return docs.withColumn("_severity", scored(F.col(text))).withColumns({
        "expected_severity": F.col("_severity.expected"), "severity": name,
        "p_toxic": F.col("_severity.toxic"), "is_toxic": F.col("_severity.toxic") >= threshold}).drop("_severity")
