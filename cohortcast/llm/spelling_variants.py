"""Group spelling variants: words one edit apart, found with a bidirectional FM-index.

An edit leaves one half of a word as it is.  So each word is searched twice: its last half is matched
exactly and extended leftwards over the first half with one error, and its first half is matched and
extended rightwards.  The index is a pair: an FM-index of the delimited vocabulary for leftward steps
and one of the reversed words for rightward steps.  Neither search turns round, so each keeps one
interval of suffix ranks.  The words are sorted and delimited, so the rank of a whole word between
delimiters is its number, and no suffix array is kept.

The vocabulary is dealt out by the letters at the end of the exact half, which near words share, and
every shard of it gets an index of its own.  Where words of one ending outgrow a shard, each part of
them is searched in each part's index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored

#: Letters of the vocabulary in one index.
SHARD_LETTERS = 2_000_000
#: Words searched at a time.
QUERIES = 100_000


def letters_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words one after the other, and where each word begins, with the total last."""
    starts = np.concatenate(([0], np.cumsum([len(w) for w in words], dtype=np.int64)))
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64), starts


class WordIndex:
    """FM-index over distinct, sorted words, each between delimiters."""

    def __init__(self, words: list[str]):
        letters, starts = letters_of(words)
        self.alphabet = np.unique(letters)
        lengths, size = np.diff(starts), len(letters) + len(words) + 1
        delimiters = np.concatenate(([0], np.cumsum(lengths + 1)))
        text = np.zeros(size, np.int64)
        inside = np.ones(size, bool)
        inside[delimiters] = False
        text[inside] = self.symbols(letters)
        # Ranks of the suffixes by ever longer beginnings; a delimiter ranks by its place, so sorted words stay in order.
        rank, reach = text + len(words), 1
        rank[delimiters] = np.arange(len(words) + 1)
        while True:
            after = np.zeros(size, np.int64)
            after[:-reach] = rank[reach:] + 1
            _, rank = np.unique(rank * (2 * size + 2) + after, return_inverse=True)
            if rank.max() == size - 1:
                break
            reach *= 2
        before = np.empty(size, np.int64)
        before[rank] = np.roll(text, 1)
        before[rank[0]] = -1  # nothing stands before the first delimiter
        self.before, self.size, self.words = before, size, len(words)
        self.places = np.sort((before * size + np.arange(size))[before >= 0])

    def symbols(self, letters: np.ndarray) -> np.ndarray:
        """1 and up for letters of the index, a number beyond them for others; 0 is the delimiter."""
        at = np.searchsorted(self.alphabet, letters)
        known = at < len(self.alphabet)
        known[known] = self.alphabet[at[known]] == letters[known]
        return np.where(known, at + 1, len(self.alphabet) + 1)

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix-rank intervals after one step to the left."""
        shift = (symbols > 0).astype(np.int64)
        return (np.searchsorted(self.places, symbols * self.size + low) + shift,
                np.searchsorted(self.places, symbols * self.size + high) + shift)

    def preceding(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(interval, letter) for each distinct letter before each interval; equal intervals are read once."""
        first, interval = np.unique(low, return_inverse=True)
        last = np.empty_like(first)
        last[interval] = high
        widths = last - first
        rows = np.arange(widths.sum()) + np.repeat(first - np.cumsum(widths) + widths, widths)
        pairs = np.unique(np.repeat(np.arange(len(first)), widths) * self.size + self.before[rows])
        pairs = pairs[pairs % self.size > 0] if len(pairs) else pairs
        of, letter = pairs // self.size, pairs % self.size
        starts, stops = np.searchsorted(of, interval), np.searchsorted(of, interval, "right")
        counts = stops - starts
        picked = np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)
        return np.repeat(np.arange(len(low)), counts), letter[picked]


def search(index: WordIndex, queries: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, word) for each indexed word that differs from a query by one edit before its last ``exact`` letters."""
    letters, starts = letters_of(queries)
    symbols = np.append(index.symbols(letters), 0)
    of = np.arange(len(queries))
    at = starts[1:] - 1                     # the letter to match next; before the first one stands the delimiter
    low, high = np.zeros(len(queries), np.int64), np.full(len(queries), index.words + 1)
    found = []

    def next_symbol(of, at):
        return np.where(at >= starts[of], symbols[at], 0)

    def finish(of, at, low, high):
        """Match the rest of the word, up to the delimiter before it."""
        while len(of):
            low, high = index.extend(next_symbol(of, at), low, high)
            alive = low < high
            of, at, low, high = of[alive], at[alive] - 1, low[alive], high[alive]
            whole = at < starts[of] - 1
            found.append((of[whole], low[whole]))
            of, at, low, high = of[~whole], at[~whole], low[~whole], high[~whole]

    while len(of):
        open_ = starts[of + 1] - 1 - at >= exact[of]
        if open_.any():
            q, a, lo, hi = of[open_], at[open_], low[open_], high[open_]
            letter = next_symbol(q, a)
            # Of equal letters in a row, dropping the outermost stands for dropping any.
            drop = (letter > 0) & (next_symbol(q, np.maximum(a - 1, starts[q] - 1)) != letter)
            finish(q[drop], a[drop] - 1, lo[drop], hi[drop])
            state, other = index.preceding(lo, hi)
            new = other != letter[state]
            state, other = state[new], other[new]
            lo, hi = index.extend(other, lo[state], hi[state])
            swap = letter[state] > 0
            finish(np.concatenate((q[state], q[state][swap])), np.concatenate((a[state], a[state][swap] - 1)),
                   np.concatenate((lo, lo[swap])), np.concatenate((hi, hi[swap])))
        more = at >= starts[of]
        of, at, low, high = of[more], at[more], low[more], high[more]
        low, high = index.extend(next_symbol(of, at), low, high)
        alive = low < high
        of, at, low, high = of[alive], at[alive] - 1, low[alive], high[alive]
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def near_words(words: DataFrame, min_length: int, shard_letters: int = SHARD_LETTERS) -> DataFrame:
    """(word, near, near_n) for each two of the distinct ``words`` (word, n) that are one edit apart, in both orders."""
    total = words.agg(F.sum(F.length("word"))).first()[0] or 0
    shards = max(1, -(-2 * total // shard_letters))
    ending = min_length // 2
    sides = words.select("word", "n", F.explode(F.array(
        F.struct(F.lit(False).alias("reverse"), F.right("word", F.lit(ending)).alias("ending")),
        F.struct(F.lit(True).alias("reverse"), F.left("word", F.lit(ending)).alias("ending")))).alias("side")).select("word", "n", "side.*")
    parts = sides.groupBy("reverse", "ending").agg(F.ceil(F.sum(F.length("word")) / shard_letters).cast("int").alias("parts")).where("parts > 1")
    slot = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    split = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.struct(
        F.concat_ws(" ", "ending", slot, k).alias("shard"), F.lit(True).alias("indexed"), (k == slot).alias("searched")))
    others = F.transform(F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: k != slot), lambda k: F.struct(
        F.concat_ws(" ", "ending", k, slot).alias("shard"), F.lit(False).alias("indexed"), F.lit(True).alias("searched")))
    whole = F.array(F.struct(F.pmod(F.xxhash64("ending"), F.lit(shards)).cast("string").alias("shard"),
                             F.lit(True).alias("indexed"), F.lit(True).alias("searched")))
    dealt = sides.join(parts, ["reverse", "ending"], "left").select(
        "reverse", "word", "n", F.inline(F.when(F.col("parts").isNull(), whole).otherwise(F.concat(split, others))))

    def find(shard: pa.Table) -> pa.Table:
        reverse = shard["reverse"][0].as_py()
        turned = lambda batch: [w[::-1] if reverse else w for w in batch["word"].to_pylist()]
        indexed = shard.filter(shard["indexed"])
        names, n = turned(indexed), indexed["n"].to_numpy()
        order = sorted(range(len(names)), key=names.__getitem__)
        names = [names[k] for k in order]
        n = n[order]
        out = {"word": [], "near": [], "near_n": []}
        if names:
            index = WordIndex(names)
            queries = turned(shard.filter(shard["searched"]))
            for at in range(0, len(queries), QUERIES):
                some = queries[at:at + QUERIES]
                lengths = np.array([len(w) for w in some])
                query, word = search(index, some, lengths // 2 if reverse else lengths - lengths // 2)
                out["word"] += [some[k] for k in query.tolist()]
                out["near"] += [names[k] for k in word.tolist()]
                out["near_n"] += n[word].tolist()
        if reverse:
            out["word"], out["near"] = ([w[::-1] for w in out[c]] for c in ("word", "near"))
        return pa.table(out, pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())]))

    pairs = dealt.groupBy("reverse", "shard").applyInArrow(find, "word string, near string, near_n long")
    return pairs.distinct()  # both searches find an edit in the middle of a word


def count_words(tokens: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n): the distinct ``word`` values of at least ``min_length`` code points that occur ``min_count`` times or more."""
    return tokens.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def group_variants(words: DataFrame, min_length: int = 7, ratio: int = 10, shard_letters: int = SHARD_LETTERS) -> DataFrame:
    """Each of ``words`` (word, n) with its standard form: (word, form, root, n, n_near, form_n).

    Words are near if they differ by one inserted, deleted or replaced code point.  A word's form is its
    most frequent near word (of equal ones the first by code points) if that is at least ``ratio`` times
    as frequent, else null.  ``root`` follows the forms to the last; it is the word itself if it has none.

    Words shorter than ``min_length`` and null words are left out, repeated rows of a word are added up,
    and other columns are left out.
    """
    if ratio < 2 or min_length < 2:
        raise ValueError("ratio and min_length must be at least 2")
    words = stored(words.where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").cast("long").alias("n")), "words")
    near = near_words(words, min_length, shard_letters).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    formed = -F.col("best.order") >= ratio * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(formed, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(formed, -F.col("best.order")).alias("form_n")), "variants")
    # Each step at least doubles the frequency, and each round doubles the steps taken.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    steps, most = 0, found.agg(F.max("form_n")).first()[0] or 0
    while most >= 1:
        most, steps = most // ratio, steps + 1
    for _ in range((steps - 1).bit_length() if steps else 0):
        roots = stored(roots, "roots")
        onward = roots.select(F.col("word").alias("of"), F.col("root").alias("onward"))
        roots = roots.join(onward, F.col("root") == F.col("of"), "left").select("word", F.coalesce("onward", "root").alias("root"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
