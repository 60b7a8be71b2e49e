"""Near-duplicate groups of documents by ProbMinHash signatures, banding and exact verification.

A text is the set of its groups of five consecutive words (shingles), each weighted by its length.
Every shingle starts a Poisson process whose rate is its weight; its arrivals fall on random
registers, and each register keeps the shingle that arrived first.  Two texts agree on a register
with a probability equal to their similarity: the weight they share divided by their joint weight.
A shingle stops as soon as its next arrival comes later than all registers' first ones.

Equal texts are merged first.  Texts that agree on a band of registers are candidates.  Groups of
candidates are then compared shingle by shingle: texts are linked if they share 0.8 or more of the
shingles that either has.  The weights steer only the search, towards shingles that say more.

A group too large for one task is compared in blocks first, which joins dense copies cheaply.  What
the blocks separate is found by rare shingles: two texts that share 0.8 of their shingles share one
of the rarest fifth of each, so every pair of texts with such a shingle in common is compared.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, LongType, StructType

from .components import connected_components
from ..session import stored
from .text import ALPHANUMERIC, blocks, hash_spans, hash_windows, mix, spans

SHINGLE = 5
REGISTERS, BANDS, BAND = 128, 24, 4
#: Candidates whose signatures agree on less are not compared; the sketch's error is about 0.06.
SKETCH_SIMILARITY = 0.5
#: Texts of one candidate group that a task compares at a time; a quarter of them is taken along to the next block.
GROUP = 4096
#: Slots in which shingles are counted to order them by rarity; any order finds all pairs, a good one tries fewer.
SLOT_BITS = 20
_ROW_BITS = np.uint64(14)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """(rows, shingles, weights, texts) per block: distinct shingles by row, named by 50 bits of their hash.

    Words are lower-case runs of letters and digits.  A text of fewer than five words is one shingle.
    A shingle weighs the square root of its length in bytes.
    """
    for data, offsets in blocks(texts, lower=True):
        n = len(offsets) - 1
        for first in range(0, n, 1 << int(_ROW_BITS)):
            last = min(n, first + (1 << int(_ROW_BITS)))
            part, own = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
            starts, ends, rows = spans(part, own, ALPHANUMERIC)
            words = hash_spans(part, starts, ends)
            sizes = np.bincount(rows, minlength=last - first)
            windows = hash_windows(words, SHINGLE)
            whole = np.flatnonzero(rows[:len(windows)] == rows[SHINGLE - 1:]) if len(windows) else np.zeros(0, np.int64)
            short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
            begin = np.searchsorted(rows, short)
            rest = [hash_windows(words[b:b + sizes[r]], int(sizes[r]))[0] for r, b in zip(short, begin)]
            keys = np.concatenate((windows[whole], np.array(rest, np.uint64)))
            of = np.concatenate((rows[whole], short)).astype(np.uint64)
            length = np.concatenate((ends[whole + SHINGLE - 1] - starts[whole], ends[begin + sizes[short] - 1] - starts[begin]))
            keys, index = np.unique((of << np.uint64(50)) | (keys >> _ROW_BITS), return_index=True)
            yield (keys >> np.uint64(50)).astype(np.int64), keys & np.uint64((1 << 50) - 1), np.sqrt(length[index]), last - first


def signatures(rows: np.ndarray, items: np.ndarray, weights: np.ndarray, n: int, registers: int = REGISTERS) -> np.ndarray:
    """ProbMinHash signatures, one row of ``registers`` items per text; texts without items get zeros."""
    first = np.full(n * registers, np.inf)
    kept = np.zeros(n * registers, np.uint64)
    time, k = np.zeros(len(items)), 0
    while len(items):
        k += 1
        random = mix(items + np.uint64(k * int(_STEP) % 2**64))
        time = time - np.log((random >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54) / weights
        place = rows * registers + (mix(random + _STEP) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, place, time)
        won = first[place] == time
        kept[place[won]] = items[won]
        go_on = time < first.reshape(n, registers).max(1)[rows]
        rows, items, weights, time = rows[go_on], items[go_on], weights[go_on], time[go_on]
    return kept.reshape(n, registers)


@arrow_udf(StructType().add("bands", ArrayType(LongType())).add("s0", LongType()).add("s1", LongType()))
def signed(texts: pa.Array) -> pa.Array:
    """Band keys and a sketch of one bit per register; null for a text without words."""
    bands, sketches, empty = [], [], []
    for rows, items, weights, n in shingles(texts):
        signature = signatures(rows, items, weights, n)
        key = np.tile(np.arange(BANDS, dtype=np.uint64) + np.uint64(1), (n, 1))
        for k in range(BAND):
            key = mix(key * _STEP + signature[:, k:BANDS * BAND:BAND])
        bands.append(key.view(np.int64))
        bits = (mix(signature) & np.uint64(1)).astype(np.uint8)
        sketches.append(np.packbits(bits, axis=1).view(np.int64))
        empty.append(np.bincount(rows, minlength=n) == 0)
    if not bands:
        bands, sketches, empty = [np.zeros((0, BANDS), np.int64)], [np.zeros((0, 2), np.int64)], [np.zeros(0, bool)]
    bands, sketches, empty = np.concatenate(bands), np.concatenate(sketches), np.concatenate(empty)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(bands) + 1) * BANDS, pa.int32()), pa.array(bands.ravel()))
    return pa.StructArray.from_arrays([lists, pa.array(sketches[:, 0]), pa.array(sketches[:, 1])], ["bands", "s0", "s1"],
                                      mask=pa.array(empty))


def by_group(batches: Iterator[pa.RecordBatch], key: str, size: int, overlap: int = 0) -> Iterator[pa.Table]:
    """Tables of whole groups from rows sorted by ``key``.

    A group of more than ``size`` rows comes in several tables that share ``overlap`` rows.
    """
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        keys = held[key].to_numpy()
        if not len(keys):
            continue
        last = int(np.searchsorted(keys, keys[-1])) if keys[0] != keys[-1] else 0
        if last:
            yield from _bounded(held.slice(0, last), key, size, overlap)
            held = held.slice(last)
        while held.num_rows > size:
            yield held.slice(0, size)
            held = held.slice(size - overlap)
    if held is not None and held.num_rows:
        yield from _bounded(held, key, size, overlap)


def _bounded(table: pa.Table, key: str, size: int, overlap: int) -> Iterator[pa.Table]:
    keys = table[key].to_numpy()
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    if sizes.max() <= size:
        yield table
        return
    for start, n in zip(starts, sizes):
        for at in range(0, max(1, n - overlap), size - overlap):
            yield table.slice(start + at, min(size, n - at))


def link(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect everything similar: each item is compared with those not reached before it.

    An item is reached once, so a dense group of n items takes far fewer than n**2 comparisons and
    gives n - 1 links.
    """
    links, left = [], np.arange(n)
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            item = queue.pop()
            near = similar(item, left)
            reached = left[near]
            links += [(item, int(k)) for k in reached]
            queue += reached.tolist()
            left = left[~near]
    return links


def _link_bands(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between texts of one band whose sketches agree well enough.

    A band of more than ``size`` texts, or one that may go on in another task, is not compared: all
    its texts are linked to a node that stands for the band.
    """
    most = int(REGISTERS * (1 - SKETCH_SIMILARITY) / 2)
    far = lambda a, b: np.bitwise_count(a ^ b).sum(-1)

    def links(table: pa.Table, before: int | None, after: int | None) -> pa.RecordBatch:
        keys, nodes = table["band"].to_numpy(), table["node"].to_numpy()
        sketch = np.stack((table["s0"].to_numpy(), table["s1"].to_numpy()), 1).view(np.uint64)
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        sizes = np.diff(np.append(starts, len(keys)))
        split = np.zeros(len(starts), bool)
        split[0] = before is None or before == keys[0]
        split[-1] |= after is None or after == keys[-1]
        whole = np.flatnonzero(np.repeat(split, sizes))
        twos = starts[(sizes == 2) & ~split]
        twos = twos[far(sketch[twos], sketch[twos + 1]) <= most]
        a, b = [nodes[whole], nodes[twos]], [mix(keys[whole].view(np.uint64)).view(np.int64), nodes[twos + 1]]
        for start, n in zip(starts[(sizes > 2) & ~split], sizes[(sizes > 2) & ~split]):
            own = sketch[start:start + n]
            found = np.array(link(n, lambda i, others: far(own[i], own[others]) <= most), np.int64).reshape(-1, 2)
            a.append(nodes[found[:, 0] + start])
            b.append(nodes[found[:, 1] + start])
        return pa.RecordBatch.from_pydict({"a": np.concatenate(a), "b": np.concatenate(b)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = table = None
        for following in by_group(batches, "band", size):
            if table is not None:
                yield links(table, before, following["band"][0].as_py())
                before = table["band"][-1].as_py()
            table = following
        if table is not None:
            yield links(table, before, None)

    return run


def _link_texts(threshold: float, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between texts of one candidate group whose exact similarity reaches ``threshold``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_group(batches, "part", size, size // 4):
            keys, nodes = table["part"].to_numpy(), table["node"].to_numpy()
            starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            found, first = [[], []], 0
            for rows, items, _, n in shingles(table["text"].combine_chunks()):
                found[0].append(rows + first)
                found[1].append(items)
                first += n
            rows, items = map(np.concatenate, found)
            a, b = [], []
            for start, stop in zip(starts, np.append(starts[1:], len(keys))):
                low, high = np.searchsorted(rows, [start, stop])
                _, names = np.unique(items[low:high], return_inverse=True)
                offsets = np.searchsorted(rows[low:high], np.arange(start, stop + 1))
                totals = np.diff(offsets)
                marked = np.zeros(len(names), np.int64)

                def similar(i: int, others: np.ndarray) -> np.ndarray:
                    mine = slice(offsets[i], offsets[i + 1])
                    marked[names[mine]] = 1
                    if len(others) < len(totals) // 2:
                        length = offsets[others + 1] - offsets[others]
                        ends = np.cumsum(length)
                        at = np.arange(ends[-1]) + np.repeat(offsets[others] - ends + length, length)
                        shared = np.bincount(np.repeat(np.arange(len(others)), length), marked[names[at]], len(others))
                    else:
                        shared = np.diff(np.concatenate(([0], np.cumsum(marked[names])))[offsets])[others]
                    marked[names[mine]] = 0
                    return shared >= (threshold - 1e-9) * (totals[i] + totals[others] - shared)

                for i, k in link(stop - start, similar):
                    a.append(nodes[start + i])
                    b.append(nodes[start + k])
            yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _slot(items: np.ndarray) -> np.ndarray:
    return (mix(items) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles per slot."""
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    for batch in batches:
        for _, items, _, _ in shingles(batch["text"]):
            counts += np.bincount(_slot(items), minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"slot": used, "n": counts[used]})


def _rare_shingles(threshold: float, counts: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The rarest shingles of each text, as many as it takes to share one with every text that is similar enough.

    ``total`` is the number of the text's shingles and ``rest`` how many are at least as common as this one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, classes, first = batch["node"].to_numpy(), batch["class"].to_numpy(), 0
            for rows, items, _, n in shingles(batch["text"]):
                order = np.lexsort((items, counts.value[_slot(items)], rows))
                rows, items = rows[order], items[order]
                total = np.bincount(rows, minlength=n)
                rest = np.cumsum(total)[rows] - np.arange(len(rows))
                rare = rest >= threshold * total[rows] - 1e-6
                of = rows[rare] + first
                yield pa.RecordBatch.from_pydict({
                    "shingle": items[rare].view(np.int64), "node": nodes[of], "class": classes[of],
                    "total": total[rows[rare]], "rest": rest[rare]})
                first += n

    return run


def _pairs(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of texts of different classes that share a rare shingle and can still be similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
            if held is None or not held.num_rows:
                continue
            shingle, cell, node, of, total, rest = (held[c].to_numpy() for c in ("shingle", "cell", "node", "class", "total", "rest"))
            new = np.flatnonzero((shingle[1:] != shingle[:-1]) | (cell[1:] != cell[:-1])) + 1
            stop = len(node) if batch is None else int(new[-1]) if len(new) else 0
            group = np.zeros(len(node), np.int64)
            group[new] = 1
            group = np.cumsum(group)[:stop]
            at, step = np.arange(stop), 1
            while len(at := at[at + step < stop]) and len(at := at[group[at] == group[at + step]]):
                to = at + step
                near = (of[at] != of[to]) & (np.minimum(rest[at], rest[to]) >= threshold / (1 + threshold) * (total[at] + total[to]) - 1e-6)
                if near.any():
                    a, b = node[at[near]], node[to[near]]
                    yield pa.RecordBatch.from_pydict({"a": np.minimum(a, b), "b": np.maximum(a, b)})
                step += 1
            held = held.slice(stop)

    return run


def _similar(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The pairs whose texts ``text`` and ``other`` share enough shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.chunked_array([batch["text"], batch["other"]]).combine_chunks()
            sets = []
            for rows, items, _, n in shingles(texts):
                sets += np.split(items, np.searchsorted(rows, np.arange(1, n)))
            n = batch.num_rows
            shared = [len(np.intersect1d(sets[k], sets[n + k], assume_unique=True)) for k in range(n)]
            near = [s >= (threshold - 1e-9) * (len(sets[k]) + len(sets[n + k]) - s) for k, s in enumerate(shared)]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return run


def _links_between_blocks(texts: DataFrame, threshold: float, size: int) -> DataFrame:
    """Links (a, b) between all similar texts (node, class, text) of different classes."""
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    slots = texts.select("text").mapInArrow(_count_slots, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts[slots["slot"].to_numpy()] = slots["n"].to_numpy()
    rare = stored(texts.mapInArrow(_rare_shingles(threshold, texts.sparkSession.sparkContext.broadcast(counts)),
                                   "shingle bigint, node bigint, class bigint, total bigint, rest bigint"), "rare-shingles")
    shared = rare.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("class").alias("low"), F.max("class").alias("high"))
    shared = shared.where("low <> high").select(F.col("shingle").alias("key"), F.ceil(F.col("n") * 2 / size).alias("parts"))
    # The texts of a frequent shingle are dealt to parts, and each two parts meet in a cell of their own.
    own = F.pmod("node", "parts")
    cells = F.when(F.col("parts") <= 2, F.array(F.lit(0).cast("long"))).otherwise(F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda k: F.least(own, k) * F.col("parts") + F.greatest(own, k)))
    met = rare.join(shared, F.col("shingle") == F.col("key")).select("shingle", F.explode(cells).alias("cell"), "node", "class", "total", "rest")
    pairs = stored(met.repartition("shingle", "cell").sortWithinPartitions("shingle", "cell").mapInArrow(
        _pairs(threshold), "a bigint, b bigint").distinct(), "pairs")
    one, other = texts.select(F.col("node").alias("n1"), "text"), texts.select(F.col("node").alias("n2"), F.col("text").alias("other"))
    return pairs.join(one, F.col("a") == F.col("n1")).join(other, F.col("b") == F.col("n2")).select("a", "b", "text", "other").mapInArrow(
        _similar(threshold), "a bigint, b bigint")


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """(doc_id, node, class_id, class_size) for every row of ``docs``.

    ``node`` is a hash of the text, ``class_id`` the least document id among the texts linked to it
    directly or through others, and ``class_size`` their number of rows.  Texts that differ only in
    case or punctuation are near-duplicates of similarity 1.  Texts without words (null, empty,
    punctuation alone) are in nobody's class but that of equal texts; a null text counts as empty.
    Rows without an id are classed by their text, and a class without any id has a null ``class_id``.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    texts = stored(docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(body).alias("node"), signed(body).alias("signed")), "signatures")
    distinct = texts.where("signed is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("signed").alias("signed"))
    bands = distinct.select("node", F.explode("signed.bands").alias("band"), "signed.s0", "signed.s1")
    candidates = stored(bands.repartitionByRange("band", "s0", "s1").sortWithinPartitions("band", "s0", "s1").mapInArrow(
        _link_bands(GROUP), "a bigint, b bigint").distinct(), "candidates")
    groups = connected_components(candidates)
    # A group that one task can compare stays in one place; a larger one is first compared in the order of its sketches.
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size")).withColumnRenamed("component", "of")
    placed = (groups.join(sizes, F.col("component") == F.col("of")).join(distinct, "node")
              .select("node", "doc_id", F.col("component").alias("part"), (F.col("size") > GROUP).alias("large"), F.explode(F.when(
                  F.col("size") <= GROUP, F.array(F.lit(0).cast("long"))).otherwise(F.array("signed.s0", "signed.s1"))).alias("place")))
    placed = stored(placed, "groups")
    bodies = docs.select(F.col(doc_id).alias("id"), body.alias("text")).withColumn("key", F.xxhash64("text"))
    # The groups grow with the corpus, so they are never broadcast.
    compared = bodies.join(placed.hint("merge"), (F.col("key") == F.col("node")) & F.col("id").eqNullSafe(F.col("doc_id"))).select(
        "part", "place", "node", "text")
    links = compared.repartitionByRange("part", "place").sortWithinPartitions("part", "place").mapInArrow(
        _link_texts(threshold, GROUP), "a bigint, b bigint")
    classes = connected_components(links)
    large = placed.where("large").select("node", "doc_id").distinct()
    if not large.isEmpty():
        large = large.join(classes.withColumnRenamed("node", "of"), F.col("node") == F.col("of"), "left").select(
            "node", "doc_id", F.coalesce("component", "node").alias("class"))
        apart = stored(bodies.join(large.hint("merge"), (F.col("key") == F.col("node")) & F.col("id").eqNullSafe(F.col("doc_id"))).select(
            "node", "class", "text").dropDuplicates(["node"]), "large-groups")
        more = _links_between_blocks(apart, threshold, GROUP)
        classes = connected_components(classes.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
    named = texts.select("doc_id", "node").join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    totals = named.groupBy("component").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return named.join(totals, "component").select("doc_id", "node", "class_id", "class_size")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row of each near-duplicate class: the one with the least id.

    Of rows that repeat both id and text, one stays.  Classes without any id keep one row each.
    """
    classes = near_duplicate_classes(docs, doc_id, text, threshold)
    stay = classes.where(F.col("doc_id").eqNullSafe(F.col("class_id"))).groupBy("doc_id", "node").agg(F.count(F.lit(1)).alias("rows"))
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(doc_id).alias("id"),
                       F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("key"))
    kept = held.join(stay, (F.col("key") == F.col("node")) & F.col("id").eqNullSafe(F.col("doc_id")))
    once = kept.where("rows = 1").select("row")
    repeated = kept.where("rows > 1").groupBy("id", "key").agg(F.first("row").alias("row")).select("row")
    return once.unionByName(repeated).select("row.*")
