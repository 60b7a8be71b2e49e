"""Weakly supervised quality filter: rules vote or abstain, and a label model weighs their votes.

Each rule looks at one property of a text and votes good (1), bad (-1) or abstains (0).  The true
quality is unknown, so expectation-maximisation estimates from all documents how often each rule
votes each way on good and on bad text, and how common bad text is.  A document's posterior
probability of being good follows from its votes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StructField, StructType

from .text import IN_LINE, NON_SPACE, blocks, hash_spans, hash_windows, per_row, spans

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_letters", "n_upper", "n_shouts",
          "n_plain_words", "n_text_lines")
WINDOW = 8
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), np.arange(0x41, 0x5B))
_LETTER = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xF5)])
_IN_LETTER = _LETTER | np.isin(np.arange(256), np.arange(0x80, 0xC0))

#: Rule name -> (good up to, bad above) for a share of words, letters or lines; between the two it abstains.
CEILINGS = {
    "repetition": (0.10, 0.30),
    "symbols": (0.03, 0.10),
    "duplicate_lines": (0.10, 0.30),
    "capitals": (0.15, 0.40),
    "exclamations": (0.05, 0.20),
    "odd_words": (0.10, 0.30),
}
RULES = ("length", "word_length", *CEILINGS)


def _repeated(hashes: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Whether each position lies in a window of ``size`` that its row holds twice or more."""
    covered = np.zeros(len(hashes) + 1, np.int64)
    windows = hash_windows(hashes, size)
    at = np.flatnonzero(rows[:len(windows)] == rows[size - 1:]) if len(windows) else np.zeros(0, np.int64)
    if len(at):
        keys = windows[at] + rows[at].astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        twice = at[order[np.concatenate((same, [False])) | np.concatenate(([False], same))]]
        np.add.at(covered, twice, 1)
        np.add.at(covered, twice + size, -1)
    return np.cumsum(covered)[:-1] > 0


def _later_copies(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whether each span equals an earlier span of its row."""
    keys = hash_spans(data, starts, ends) + rows.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
    _, first = np.unique(keys, return_index=True)
    later = np.ones(len(keys), bool)
    later[first] = False
    return later


@arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def text_counts(texts: pa.Array) -> pa.Array:
    """Counts over whole texts (null: empty), in the order of ``COUNTS``.

    Words are runs without ASCII white space; ``word_chars`` counts their code points.
    ``n_dup_lines`` counts lines with a word that equal an earlier line; ``n_repeat_words`` counts
    words in windows of eight words that the text holds twice or more, the first included.
    Plain words are letters, with one other character at the end at most.
    """
    parts = []
    for data, offsets in blocks(texts):
        n = len(offsets) - 1
        starts, ends, rows = spans(data, offsets, NON_SPACE)
        of_byte = np.concatenate(([0], np.cumsum(NON_SPACE[data] & ((data & 0xC0) != 0x80))))
        sums = [np.diff(np.concatenate(([0], np.cumsum(t[data])))[offsets]) for t in (_SYMBOLS, _LETTER, _UPPER)]
        from_, to, line_rows = spans(data, offsets, IN_LINE)
        has_word = np.searchsorted(starts, to) > np.searchsorted(starts, from_)
        from_, to, line_rows = from_[has_word], to[has_word], line_rows[has_word]
        others = np.concatenate(([0], np.cumsum(~_IN_LETTER[data])))
        plain = _IN_LETTER[data[starts]] & (others[ends - 1] == others[starts])
        repeated = _repeated(hash_spans(data, starts, ends), rows, WINDOW)
        parts.append([
            per_row(rows, n), np.diff(of_byte[offsets]), sums[0],
            per_row(line_rows[_later_copies(data, from_, to, line_rows)], n), per_row(rows[repeated], n),
            sums[1], sums[2], per_row(rows[data[ends - 1] == 0x21], n), per_row(rows[plain], n),
            per_row(line_rows, n),
        ])
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(COUNTS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(COUNTS))


def rule_votes(counts: Column) -> dict[str, Column]:
    """Each rule's vote (1 good, -1 bad, 0 abstains) from a ``text_counts`` struct."""
    c = {name: counts[name].cast("double") for name in COUNTS}
    share = lambda part, whole: F.coalesce(F.try_divide(c[part], c[whole]), F.lit(0.0))
    shares = {
        "repetition": share("n_repeat_words", "n_words"),
        "symbols": share("n_symbols", "n_words"),
        "duplicate_lines": share("n_dup_lines", "n_text_lines"),
        "capitals": share("n_upper", "n_letters"),
        "exclamations": share("n_shouts", "n_words"),
        "odd_words": 1 - F.coalesce(F.try_divide(c["n_plain_words"], c["n_words"]), F.lit(1.0)),
    }
    mean = share("word_chars", "n_words")
    vote = lambda good, bad: F.when(bad, -1).when(good, 1).otherwise(0)
    return {
        "length": vote(c["n_words"] >= 50, c["n_words"] < 20),
        "word_length": vote(mean.between(3, 10), (mean < 2) | (mean > 15)),
        **{name: vote(shares[name] <= good, shares[name] > bad) for name, (good, bad) in CEILINGS.items()},
    }


def base_failed(counts: Column) -> Column:
    """The two hard limits: under 20 words, or over 30 % of the words in repeated windows."""
    return (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])


def fit_label_model(patterns: list[tuple], passes: int = 200, tolerance: float = 1e-9) -> tuple[float, np.ndarray]:
    """Prior log-odds of good text and, per rule, the log-odds that its votes -1, 0 and 1 add.

    ``patterns`` holds (votes..., number of documents) for each distinct combination of votes.
    Rules are written to object rarely, each to one kind of defect.  So the first guess is that an
    objection is far more frequent on bad text than on good, and that approval says little.
    Each estimate is smoothed by one document, which keeps every log-odds finite.
    """
    if not patterns:
        return 0.0, np.zeros((0, 3))
    table = np.array(patterns, float)
    votes, n = table[:, :-1].astype(int) + 1, table[:, -1]
    good = 1 / (1 + np.exp(-(2.0 - 3.0 * (votes == 0).sum(1) + 0.3 * (votes == 2).sum(1))))
    for _ in range(passes):
        weight = np.stack([n * (1 - good), n * good])
        prior = math.log((weight[1].sum() + 1) / (weight[0].sum() + 1))
        seen = np.stack([[np.bincount(votes[:, j], w, 3) + 1 for j in range(votes.shape[1])] for w in weight])
        rate = np.log(seen / seen.sum(2, keepdims=True))
        odds = rate[1] - rate[0]
        odds[:, 1] = 0  # an abstention is no evidence
        score = prior + sum(odds[j, votes[:, j]] for j in range(votes.shape[1]))
        now = 1 / (1 + np.exp(-np.clip(score, -500, 500)))
        done = np.abs(now - good).max() < tolerance
        good = now
        if done:
            break
    return prior, odds


def rate_quality(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` with a struct column ``quality``: the text counts, ``base_failed``, ``p_good`` and ``kept``.

    The label model is fitted on the votes of all documents: they are counted by combination, of
    which there are at most 3 to the number of rules, whatever the number of documents.  A document
    is kept if it passes the hard limits and its posterior probability of being good reaches
    ``threshold``.  Null and empty texts fail the hard limits; equal texts get equal results; an
    existing column ``quality`` is replaced; an empty table gives an empty table.
    """
    counted = docs.withColumn("quality", text_counts(F.col(text)))
    votes = rule_votes(F.col("quality"))
    patterns = (docs.select(text_counts(F.col(text)).alias("quality"))
                .select(*[v.alias(k) for k, v in votes.items()]).groupBy(*votes).count().collect())
    prior, odds = fit_label_model([tuple(r) for r in sorted(patterns)])
    score = F.lit(prior)
    for vote, row in zip(votes.values(), odds):
        score = score + F.when(vote == 1, float(row[2])).when(vote == -1, float(row[0])).otherwise(0.0)
    p_good = 1 / (1 + F.exp(-score))
    failed = base_failed(F.col("quality"))
    return counted.withColumn("quality", F.struct(
        *[F.col("quality")[c].alias(c) for c in COUNTS], failed.alias("base_failed"), p_good.alias("p_good"),
        (~failed & (p_good >= threshold)).alias("kept")))


def keep_good(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``rate_quality`` keeps, with their own columns only."""
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text).alias("body"))
    return rate_quality(held, "body", threshold).where("quality.kept").select("row.*")
