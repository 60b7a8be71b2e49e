"""Find documents that contain benchmark items: BM25 retrieval with block-max pruning, then verification.

The benchmark is indexed; every passage of the documents is a query.  An item's words carry their
BM25 weight divided by the item's own total, so a passage that holds the whole item scores 1 and one
threshold serves all items.  An inverted index leads from each word to the blocks of items that need
it: without one of its weightiest words an item can't reach the threshold, so common words have few
postings.  Each posting has the word's largest weight in the block, and their sum bounds every item of
the block.  Only blocks whose bound reaches the threshold have their items scored, and what reaches it
then is verified word by word.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .text import ALPHANUMERIC, blocks, hash_spans, hash_windows, spans

SEGMENT = 32
BLOCK = 8
#: Text of the items in one index; a larger benchmark is searched in several passes.
INDEX_CHARS = 20_000_000
#: Passages and blocks scored at a time.
SCORED = 20_000
K1, B = 1.2, 0.75
GRAM = 3
_SENTENCE_ENDS = np.isin(np.arange(256), list(b".?!\n"))


@dataclass
class Statistics:
    """Word rarity and segment length over the whole benchmark, however it is dealt to indexes."""
    words: np.ndarray       # sorted hashes of the vocabulary
    held: np.ndarray        # segments with each word
    segments: int
    length: float           # mean words of a segment


@dataclass
class Index:
    words: np.ndarray       # sorted hashes of the vocabulary
    postings: np.ndarray    # first posting of each word, and their number
    blocks: np.ndarray      # block of each posting
    maxima: np.ndarray      # largest weight of the word in the block
    rest: np.ndarray        # per block, the most that words without a posting add
    members: np.ndarray     # words of each segment, one row each; the vocabulary's size fills the rows up
    weights: np.ndarray     # and their weights
    item_of: np.ndarray     # item of each segment
    lengths: np.ndarray     # words of each item
    questions: list         # hashed word groups of each item's question
    answers: list           # and of its answer
    ids: list


def grams(words: np.ndarray) -> np.ndarray:
    """Distinct hashed groups of three consecutive words; a shorter text is one group."""
    return np.unique(hash_windows(words, min(GRAM, len(words)))) if len(words) else np.zeros(0, np.uint64)


def read_items(texts: list) -> list[tuple[int, np.ndarray, int]]:
    """(row, hashed words, first word of the answer) of the items that have words.

    The last sentence or line of an item is its answer; in an item of one sentence the last third counts.
    """
    items, row = [], 0
    for data, offsets in blocks(pa.array(texts, pa.string()), lower=True):
        starts, ends, rows = spans(data, offsets, ALPHANUMERIC)
        hashes, stops = hash_spans(data, starts, ends), np.cumsum(_SENTENCE_ENDS[data])
        for k in range(len(offsets) - 1):
            of = slice(*np.searchsorted(rows, [k, k + 1]))
            words, sentence = hashes[of], stops[starts[of]]
            if len(words):
                items.append((row + k, words, int(np.searchsorted(sentence, sentence[-1])) or len(words) - max(1, len(words) // 3)))
        row += len(offsets) - 1
    return items


def segments_of(items: list) -> tuple[list[np.ndarray], np.ndarray]:
    """The items' words in segments of about equal length, and the item of each segment."""
    parts = [np.array_split(words, math.ceil(len(words) / SEGMENT)) for _, words, _ in items]
    return [part for of_item in parts for part in of_item], np.repeat(np.arange(len(items)), [len(p) for p in parts])


def count_words(texts: list) -> Statistics:
    segments, _ = segments_of(read_items(texts))
    words, held = np.unique(np.concatenate([np.unique(s) for s in segments] or [np.zeros(0, np.uint64)]), return_counts=True)
    return Statistics(words, held, len(segments), sum(map(len, segments)) / max(1, len(segments)))


def added(one: Statistics, other: Statistics) -> Statistics:
    words, of = np.unique(np.concatenate((one.words, other.words)), return_inverse=True)
    n = one.segments + other.segments
    return Statistics(words, np.bincount(of, np.concatenate((one.held, other.held)), len(words)).astype(np.int64), n,
                      (one.length * one.segments + other.length * other.segments) / max(1, n))


def build_index(ids: list, texts: list, threshold: float, known: Statistics | None = None) -> Index | None:
    """Index of the items that have words, for passages that reach ``threshold`` of an item's weight."""
    items = read_items(texts)
    if not items:
        return None
    known = known or count_words(texts)
    segments, item_of = segments_of(items)
    vocabulary, n = np.unique(np.concatenate(segments)), len(segments)
    held = known.held[np.searchsorted(known.words, vocabulary)]
    rarity = np.log1p((known.segments - held + 0.5) / (held + 0.5))
    members, weights = np.full((n, SEGMENT), len(vocabulary)), np.zeros((n, SEGMENT))
    for k, segment in enumerate(segments):
        words, counts = np.unique(np.searchsorted(vocabulary, segment), return_counts=True)
        members[k, :len(words)] = words
        weights[k, :len(words)] = rarity[words] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * len(segment) / known.length))
    weights /= weights.sum(1, keepdims=True)
    # The lightest words that together stay below the threshold get no postings.
    order = np.argsort(weights, axis=1, kind="stable")
    light = np.empty((n, SEGMENT), bool)
    np.put_along_axis(light, order, np.cumsum(np.take_along_axis(weights, order, 1), 1) < threshold - 1e-4, 1)
    rest = np.maximum.reduceat((weights * light).sum(1), np.arange(0, n, BLOCK))
    segment, place = np.nonzero(~light & (weights > 0))
    key = members[segment, place] * len(rest) + segment // BLOCK
    order = np.argsort(key, kind="stable")
    key, first = np.unique(key[order], return_index=True)
    maxima = np.maximum.reduceat(weights[segment, place][order], first)
    return Index(vocabulary, np.searchsorted(key // len(rest), np.arange(len(vocabulary) + 1)), key % len(rest), maxima, rest,
                 members, weights, item_of, np.array([len(w) for _, w, _ in items]),
                 [grams(w[:cut]) for _, w, cut in items], [grams(w[cut:]) for _, w, cut in items], [ids[r] for r, _, _ in items])


def expanded(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``counts`` of them, one after the other."""
    return np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)


def candidates(index: Index, words: np.ndarray, rows: np.ndarray, threshold: float) -> set[tuple[int, int, int]]:
    """(first word, last word, segment) of the passages whose BM25 share of a segment reaches ``threshold``.

    Passages are two consecutive chunks of 32 words, so each segment lies whole within one.
    """
    if not len(words):
        return set()
    at = np.minimum(np.searchsorted(index.words, words), len(index.words) - 1)
    hit = np.flatnonzero(index.words[at] == words)
    place = np.arange(len(words)) - np.searchsorted(rows, rows)
    chunks = np.flatnonzero(place % SEGMENT == 0)
    ends = np.append(chunks[1:], len(words))
    paired = np.append(rows[chunks[1:]] == rows[chunks[:-1]], False)
    of = np.searchsorted(chunks, hit, "right") - 1
    second = (of > 0) & paired[of - 1]  # a chunk also ends the passage before
    size, n_blocks = len(index.words) + 1, len(index.rest)
    held = np.unique(np.concatenate((of, of[second] - 1)) * size + np.concatenate((at[hit], at[hit][second])))
    passage, word = held // size, held % size
    counts = index.postings[word + 1] - index.postings[word]
    posting = expanded(index.postings[word], counts)
    key = np.repeat(passage, counts) * n_blocks + index.blocks[posting]
    order = np.argsort(key, kind="stable")
    key, first = np.unique(key[order], return_index=True)
    if not len(key):
        return set()
    bounds = np.add.reduceat(index.maxima[posting][order], first) + index.rest[key % n_blocks]
    key, out = key[bounds >= threshold - 1e-4], set()
    for k in range(0, len(key), SCORED):
        passage, block = key[k:k + SCORED] // n_blocks, key[k:k + SCORED] % n_blocks
        inside = np.minimum(BLOCK, len(index.members) - block * BLOCK)
        passage, segment = np.repeat(passage, inside), expanded(block * BLOCK, inside)
        wanted = passage[:, None] * size + index.members[segment]
        found = held[np.minimum(np.searchsorted(held, wanted), len(held) - 1)] == wanted
        reached = (index.weights[segment] * found).sum(1) >= threshold - 1e-9
        for p, s in zip(passage[reached].tolist(), segment[reached].tolist()):
            out.add((int(chunks[p]), int(ends[p + 1] if paired[p] else ends[p]), s))
    return out


def overlaps(index: Index, item: int, words: np.ndarray) -> tuple[float, float]:
    """Shares of an item's question and answer whose word groups occur in ``words``."""
    def share(part):
        if not len(part):
            return 1.0
        sizes = {GRAM} if len(part) > 1 else {1, 2, GRAM}
        return float(max(np.isin(part, hash_windows(words, s)).mean() for s in sizes))

    return share(index.questions[item]), share(index.answers[item])


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", threshold: float = 0.6, question: float = 0.6, answer: float = 0.5) -> DataFrame:
    """``docs`` with an array column ``leaks`` of (item, question_overlap, answer_overlap), one entry per item found.

    A passage must reach ``threshold`` of an item's BM25 total and hold the given shares of the word
    groups of its question and its answer.  Case and punctuation do not matter.  Null and empty
    texts have no leaks, items without words match nothing, an empty benchmark finds nothing, and an
    existing column ``leaks`` is replaced.

    One index holds about ``INDEX_CHARS`` characters of items, which bounds what each task receives;
    a larger benchmark is dealt to several indexes, and every passage is checked against each.  Word
    rarity and lengths always come from the whole benchmark, so the result does not depend on that.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / INDEX_CHARS))
    kind = items.schema["id"].dataType.simpleString()
    schema = f"array<struct<item:{kind},question_overlap:double,answer_overlap:double>>"

    def dealt(part: int) -> tuple[list, list]:
        mine = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        return [r[0] for r in mine], [r[1] for r in mine]

    known = reduce(added, (count_words(dealt(k)[1]) for k in range(parts))) if parts > 1 else None

    def search(part: int):
        shared = spark.sparkContext.broadcast(build_index(*dealt(part), threshold, known))

        @arrow_udf(schema)
        def leaks(texts: pa.Array) -> pa.Array:
            index, out = shared.value, []
            for data, offsets in blocks(texts, lower=True):
                found: list[dict] = [{} for _ in range(len(offsets) - 1)]
                starts, ends, rows = spans(data, offsets, ALPHANUMERIC)
                words = hash_spans(data, starts, ends)
                for start, stop, segment in candidates(index, words, rows, threshold) if index else ():
                    item, row = int(index.item_of[segment]), int(rows[start])
                    if item not in found[row] or min(found[row][item]) < 1:
                        low, high = np.searchsorted(rows, [row, row + 1])
                        reach = int(index.lengths[item])
                        shares = overlaps(index, item, words[max(low, start - reach):min(high, stop + reach)])
                        if shares[0] >= question and shares[1] >= answer:
                            found[row][item] = max(shares, found[row].get(item, shares))
                out += [[{"item": index.ids[k], "question_overlap": q, "answer_overlap": a}
                         for k, (q, a) in sorted(hits.items())] for hits in found]
            return pa.array(out, pa.list_(pa.struct([("item", item_type), ("question_overlap", pa.float64()),
                                                     ("answer_overlap", pa.float64())])))
        return leaks.asNondeterministic()(F.col(text))  # else a filter on the result would search twice

    from pyspark.sql.pandas.types import to_arrow_type

    item_type = to_arrow_type(items.schema["id"].dataType)
    return docs.withColumn("leaks", F.concat(*[search(k) for k in range(parts)]))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with their own columns only; see ``find_leaks``."""
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text).alias("body"))
    return find_leaks(held, benchmark, "body", **options).where(F.size("leaks") == 0).select("row.*")
