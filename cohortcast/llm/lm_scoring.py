"""Cross-entropy difference: how much more a text resembles a target corpus than the whole corpus.

Two bigram models with the same vocabulary and smoothing are counted, one on the target documents
and one on all documents, whose counts are scaled to the target's size so that both are smoothed
alike.  A document's score is its mean loss per word under the target model minus that under the
background model: the lower, the closer to the target.

The models hold every word and pair of the corpus, so they grow with it and no task could hold them
whole.  Documents are packed into chunks of bounded size instead.  Each chunk counts its own words
and pairs once, the counts are added up by ranges of their hashes, and each chunk gets back the
totals of just what it holds.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from ..session import stored
from .text import ALPHANUMERIC, blocks, hash_spans, mix, spans

CHUNK_BYTES = 1 << 24
RESULTS = ("n_scored_words", "target_loss", "background_loss", "loss_difference")
_START = np.uint64(0x5851F42D4C957F2D)
#: The two lowest bits of a key tell what it counts.
_WORD, _BEFORE, _PAIR = np.uint64(0), np.uint64(1), np.uint64(2)


def squeezed(values: np.ndarray) -> bytes:
    """64-bit integers as compressed bytes; like bytes of all values lie together, as most high ones are zero."""
    raw = values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def restored(data: bytes) -> np.ndarray:
    raw = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(raw, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(rows, keys) of all words in order; the three keys stand for the word, the word before it and their pair."""
    found, first = [(np.zeros(0, np.int64), np.zeros((3, 0), np.uint64))], 0
    for data, offsets in blocks(texts, lower=True):
        starts, ends, rows = spans(data, offsets, ALPHANUMERIC)
        words = hash_spans(data, starts, ends)
        before = np.concatenate(([_START], words[:-1]))[:len(words)]
        before[np.concatenate(([True], rows[1:] != rows[:-1]))[:len(rows)]] = _START
        keys = np.stack((words, mix(before), mix(before * np.uint64(3) + words))) & ~np.uint64(3)
        found.append((rows + first, keys | np.array([[_WORD], [_BEFORE], [_PAIR]])))
        first += len(offsets) - 1
    return np.concatenate([r for r, _ in found]), np.concatenate([k for _, k in found], 1)


def _packed(text: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Chunks of whole rows, about ``CHUNK_BYTES`` of text each, as one row with the rows in Arrow's format."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, held, size = TaskContext.get().partitionId() << 32, [], 0

        def row() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                for part in held:
                    out.write_batch(part)
            return pa.RecordBatch.from_pydict({"chunk": [chunk], "size": [size], "rows": [sink.getvalue().to_pybytes()]})

        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(), dtype=np.int64)
            start = 0
            while start < batch.num_rows:
                done = int(ends[start - 1]) if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, done + CHUNK_BYTES - size, "right")))
                held.append(batch.slice(start, stop - start))
                size += int(ends[stop - 1]) - done
                if stop < batch.num_rows or size >= CHUNK_BYTES:
                    yield row()
                    chunk, held, size = chunk + 1, [], 0
                start = stop
        if held:
            yield row()

    return run


def _unpacked(rows: bytes) -> pa.Table:
    return pa.ipc.open_stream(rows).read_all()


def _count(text: int, ranges: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of each chunk's distinct keys, one row per chunk and range of keys that it holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([(k << 64) // ranges for k in range(ranges)], np.uint64)
        for batch in batches:
            for chunk, packed in zip(batch["chunk"].to_pylist(), batch["rows"]):
                table = _unpacked(packed.as_buffer())
                rows, keys = word_keys(table.column(text))
                chosen = table.column(table.num_columns - 1).to_numpy().astype(bool)
                names, counts = [], []
                for flag in (False, True):
                    mine = np.unique(keys[:, chosen[rows] == flag], return_counts=True)
                    names.append(mine[0])
                    counts.append(mine[1])
                distinct = np.unique(np.concatenate(names))
                others, target = np.zeros((2, len(distinct)), np.int64)
                others[np.searchsorted(distinct, names[0])] = counts[0]
                target[np.searchsorted(distinct, names[1])] = counts[1]
                cuts = np.append(np.searchsorted(distinct, edges), len(distinct))
                held = np.flatnonzero(np.diff(cuts))
                parts = [slice(cuts[k], cuts[k + 1]) for k in held]
                yield pa.RecordBatch.from_pydict({
                    "range": pa.array(held, pa.int64()), "chunk": pa.array([chunk] * len(held), pa.int64()),
                    "keys": pa.array([squeezed(np.diff(distinct[p], prepend=np.uint64(0))) for p in parts], pa.binary()),
                    "target": pa.array([squeezed(target[p]) for p in parts], pa.binary()),
                    "all": pa.array([squeezed((target + others)[p]) for p in parts], pa.binary())})

    return run


def _add_up(table: pa.Table) -> pa.Table:
    """The corpus totals of every chunk's keys in one range, and on the first row the range's vocabulary and words."""
    keys = [np.cumsum(restored(k), dtype=np.uint64) for k in table["keys"].to_pylist()]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = [np.bincount(place, np.concatenate([restored(v) for v in table[c].to_pylist()])).astype(np.int64)
              for c in ("target", "all")]
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    parts = np.split(place, cuts)
    words = (distinct & np.uint64(3)) == _WORD
    once = lambda value: pa.array([int(value)] + [0] * (len(parts) - 1), pa.int64())
    return pa.table({"range": table["range"], "chunk": table["chunk"],
                     "target": pa.array([squeezed(totals[0][p]) for p in parts], pa.binary()),
                     "all": pa.array([squeezed(totals[1][p]) for p in parts], pa.binary()),
                     "vocabulary": once(words.sum()), "target_words": once(totals[0][words].sum()),
                     "all_words": once(totals[1][words].sum())})


def losses(seen: np.ndarray, own: np.ndarray | float, scale: float, words: float, vocabulary: int, prior: float = 2.0) -> np.ndarray:
    """Loss of each word in nats after the word before it.

    ``seen`` holds the model's counts of the word, the word before and the pair; ``own`` is 1 where
    the model has counted that very word.  A pair's probability leans on the word's own frequency,
    and that on an even spread over the vocabulary, with a weight of ``prior`` observations and of
    0.01 per word.
    """
    word, before, pair = np.maximum(seen - own, 0.0) * scale
    alone = (word + 0.01) / (words * scale + 0.01 * vocabulary)
    return -np.log((pair + prior * alone) / (before + prior))


def cross_entropy_difference(docs: DataFrame, target: Column, text: str = "text") -> DataFrame:
    """``docs`` with ``n_scored_words``, ``target_loss``, ``background_loss`` and ``loss_difference`` per word.

    ``target`` is a condition on ``docs`` that marks the target corpus (null: not in it).  Each word
    is scored without its own occurrence in the counts, so target documents gain nothing from having
    been counted.  Texts without words have null losses; existing columns of these names are replaced;
    an empty table stays empty.
    """
    names = [c for c in docs.columns if c.lower() not in RESULTS]
    at = names.index(text)
    # Numbered names cannot clash with one another or with the target mark.
    rows = docs.select(*[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(names)],
                       F.coalesce(target, F.lit(False)).alias("target"))
    chunks = stored(rows.mapInArrow(_packed(at), "chunk bigint, size bigint, rows binary"), "chunks")
    ranges = max(1, math.ceil((chunks.agg(F.sum("size")).first()[0] or 0) / CHUNK_BYTES))
    counts = chunks.select("chunk", "rows").mapInArrow(
        _count(at, ranges), "range bigint, chunk bigint, keys binary, target binary, all binary")
    totals = stored(counts.groupBy("range").applyInArrow(
        _add_up, "range bigint, chunk bigint, target binary, all binary, vocabulary bigint, target_words bigint, all_words bigint"), "totals")
    vocabulary, of_target, of_all = [n or 0 for n in totals.agg(*[F.sum(c) for c in ("vocabulary", "target_words", "all_words")]).first()]

    def score(packed: pa.Table, model: pa.Table) -> pa.Table:
        table = _unpacked(packed["rows"][0].as_buffer())
        rows, keys = word_keys(table.column(at))
        place = np.searchsorted(np.unique(keys), keys)
        chosen = table.column(table.num_columns - 1).to_numpy().astype(bool)
        model = model.sort_by("range")
        n, sums = np.bincount(rows, minlength=table.num_rows), []
        for column, own, scale, words in (("target", chosen[rows], 1.0, of_target), ("all", 1.0, of_target / max(1, of_all), of_all)):
            seen = np.concatenate([np.zeros(0, np.uint64), *map(restored, model[column].to_pylist())]).astype(float)
            sums.append(np.bincount(rows, losses(seen[place], own, scale, words, vocabulary), table.num_rows) / np.maximum(n, 1))
        results = [pa.array(n, pa.int64()), *[pa.array(v, pa.float64(), mask=n == 0) for v in (*sums, sums[0] - sums[1])]]
        return pa.table([*table.columns[:-1], *results], [*table.column_names[:-1], *RESULTS])

    schema = StructType(rows.schema.fields[:-1]).add(RESULTS[0], LongType())
    for name in RESULTS[1:]:
        schema = schema.add(name, DoubleType())
    scored = chunks.select("chunk", "rows").groupBy("chunk").cogroup(totals.select("chunk", "range", "target", "all").groupBy("chunk"))
    return scored.applyInArrow(score, schema).toDF(*names, *RESULTS)
