"""Repair the turn structure of conversations at the least cost, by weighted interval parsing.

A sound conversation is empty, or an optional system turn and then pairs of a user and an assistant
turn.  A turn may be kept, given another role or deleted, and empty turns may be inserted anywhere.
The grammar of repairs is in Chomsky normal form: a symbol ``(p, q)`` covers the spans that lead from
role state p to q, and is either two symbols ``(p, r) (r, q)`` or one edited turn.  The cell of a span
holds the cheapest (cost, audit) of each symbol, where the audit lists the edits' initials; insertions
are closed over around every turn.  Cells are combined bottom-up by span length, 1, 2, 4 and so on:
as symbols carry the states at both ends, every way to split a span gives the same cell, so the chart
needs no other spans and grows in proportion to the conversation.

Long conversations are parsed in pieces of bounded length by many tasks; one step then combines the
pieces' cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema

from ..session import stored

#: Role states: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: States before and after a turn, by the initial of its role.
STEPS = {"s": ((START, SYSTEM),), "u": ((START, USER), (SYSTEM, USER), (ASSISTANT, USER)), "a": ((USER, ASSISTANT),),
         "-": tuple((p, p) for p in range(4))}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Turns parsed by one call.
PIECE = 4096
WHITE_SPACE = " \t\n\x0b\f\r"
_CELL = pa.list_(pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
_PIECE = pa.struct([("cell", _CELL), ("first", pa.string()), ("last", pa.string()), ("illegal", pa.int64())])
_CELL_TYPE = "array<struct<before:int,after:int,cost:bigint,audit:string>>"


def joined(left: dict, right: dict) -> dict:
    """Cell of two neighbouring spans: per pair of states the least (cost, audit) over all states between them."""
    out: dict = {}
    for (p, r), (cost, audit) in left.items():
        for (s, q), (more, rest) in right.items():
            if r == s:
                new = (cost + more, audit + rest)
                if (p, q) not in out or new < out[p, q]:
                    out[p, q] = new
    return out


@lru_cache(None)
def inserted() -> dict:
    """Cell of the empty span: any number of inserted turns."""
    one = {step: (INSERT, "I") for step in STEPS["u"] + STEPS["a"]} | {(p, p): (0, "") for p in range(4)}
    while (more := joined(one, one)) != one:
        one = more
    return one


@lru_cache(None)
def edited(turn: str) -> dict:
    """Cell of one turn, given as the initial of its role and its fault: 0 none, 1 must go, 2 truncated."""
    initial, fault = turn
    extra = TRUNCATED if fault == "2" else 0
    ways = [((p, p), (DELETE, "D")) for p in range(4)]
    if fault != "1":
        ways += [(step, (extra, "K")) for step in STEPS.get(initial, ())]
        ways += [(step, (REROLE + extra, "R")) for step in STEPS["u"] + STEPS["a"]]
    cell: dict = {}
    for step, way in ways:
        cell[step] = min(way, cell.get(step, way))
    return joined(joined(inserted(), cell), inserted())


def combined(cells: list) -> dict:
    """Cell of consecutive spans, combined bottom-up: neighbours first, then neighbours of twice the length."""
    while len(cells) > 1:
        cells = [joined(*cells[k:k + 2]) if k + 1 < len(cells) else cells[k] for k in range(0, len(cells), 2)]
    return cells[0] if cells else inserted()


@lru_cache(1 << 12)
def parsed(turns: str) -> dict:
    """Cell of a span of turns, two characters each; see ``edited``."""
    return combined([edited(turns[k:k + 2]) for k in range(0, len(turns), 2)])


def cheapest(cell: dict) -> tuple[int, str]:
    """(cost, audit) of the cheapest sound conversation."""
    return min(cell[START, q] for q in (START, ASSISTANT) if (START, q) in cell)


def is_legal(before: str, after: str) -> bool:
    return before + after in ("su", "ua", "au")


def order_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, turn, role, text), stored in the order of conversations and turns.

    ``place`` grows along each conversation.  Turns without a number come first; turns with the same
    number are ordered by role and text.  Other columns are left out.
    """
    order = ["conv_id", "turn", "role", "text"]
    sorted_turns = turns.select(*order).repartitionByRange("conv_id", "turn").sortWithinPartitions(*order)
    return stored(sorted_turns.withColumn("place", F.monotonically_increasing_id()), "turns")


def find_repairs(ordered: DataFrame) -> DataFrame:
    """Per conversation of ``order_turns``, its faults and the cheapest repair.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count turns by
    their first fault (no text, role and text as in an earlier turn, no end of sentence); ``illegal``
    counts neighbouring turns whose roles may not follow each other.  ``cost`` and ``audit`` describe
    the cheapest edits, of equal ones the first by alphabet: turns are kept (K), given another role
    (R, 1), deleted (D, 2, required for blank and duplicate ones) or inserted (I, 5); a truncated turn
    that stays costs 5 more.  A null text is blank, a null role unknown, and a null conv_id an id like
    any other.
    """
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE))
    # Duplicates are told by the place of their first copy, so no group of equal turns is ever gathered.
    rows = ordered.select("conv_id", "place", "turn", F.coalesce("role", F.lit("?")).alias("role"), F.sha2("text", 256).alias("digest"),
                          (text == "").alias("blank"), (~F.right(text, F.lit(1)).isin(".", "!", "?")).alias("open"))
    first = rows.where("not blank").groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place"))
    rows = rows.join(first.select("place", F.lit(True).alias("new")), "place", "left")
    fault = F.when(F.col("blank"), "blank").when(F.col("new").isNull(), "duplicate").when(F.col("open"), "truncated")
    initial = F.left("role", F.lit(1))
    code = F.concat(F.when(initial == "", "-").when(initial.isin("s", "u", "a"), initial).otherwise("?"),
                    F.when(fault == "truncated", "2").when(fault.isNull(), "0").otherwise("1"))
    rows = rows.select("conv_id", "place", "turn", fault.alias("fault"), code.alias("code"))
    pieces = rows.groupBy("conv_id", F.floor(F.col("place") / PIECE).alias("piece")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "code"))), lambda r: r["code"]), "").alias("codes"))

    @arrow_udf(f"cell {_CELL_TYPE}, first string, last string, illegal long")
    def parse(codes: pa.Array) -> pa.Array:
        out = []
        for turns in codes.to_pylist():
            roles = turns[::2]
            out.append({"cell": [(*states, *way) for states, way in parsed(turns).items()], "first": roles[0], "last": roles[-1],
                        "illegal": sum(not is_legal(*pair) for pair in zip(roles, roles[1:]))})
        return pa.array([{**r, "cell": [dict(zip(("before", "after", "cost", "audit"), c)) for c in r["cell"]]} for r in out], _PIECE)

    @arrow_udf("cost long, audit string, illegal long")
    def combine(conversations: pa.Array) -> pa.Array:
        out = []
        for parts in conversations.to_pylist():
            parts = [p["parse"] for p in parts]
            cells = [{(c["before"], c["after"]): (c["cost"], c["audit"]) for c in p["cell"]} for p in parts]
            cost, audit = cheapest(combined(cells))
            borders = sum(not is_legal(a["last"], b["first"]) for a, b in zip(parts, parts[1:]))
            out.append({"cost": cost, "audit": audit, "illegal": borders + sum(p["illegal"] for p in parts)})
        return pa.array(out, pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("illegal", pa.int64())]))

    repairs = pieces.select("conv_id", "piece", parse("codes").alias("parse")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("piece", "parse")), lambda a, b: F.sign(a["piece"] - b["piece"]).cast("int")).alias("parts")) \
        .select("conv_id", combine("parts").alias("repair"))
    count = lambda name: F.count_if(F.col("fault") == name).alias(name)
    numbers = rows.groupBy("conv_id", "turn").agg(*[count(name) for name in ("blank", "duplicate", "truncated")]).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")])
    repairs = repairs.withColumnRenamed("conv_id", "of")
    return numbers.join(repairs, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "repair.illegal", "repair.cost", "repair.audit")


def apply_repairs(ordered: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, position, turn, role, text, edit), one row per turn.

    ``ordered`` and ``repairs`` come from ``order_turns`` and ``find_repairs``.  Inserted turns have no
    number and an empty text.  Each partition holds whole conversations in order, and turns stream
    through: only the audit of one conversation is held at a time.
    """
    merged = ordered.withColumn("audit", F.lit(None).cast("string")).unionByName(
        repairs.select("conv_id", F.lit(-1).cast("long").alias("place"), "audit"), allowMissingColumns=True)
    merged = merged.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "place", "turn", "role", "text", "audit")
    result = merged.select("conv_id", F.col("place").alias("position"), "turn", "role", "text", F.col("audit").alias("edit")).schema
    columns = to_arrow_schema(result)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, audit, at, position, state = None, "", 0, 0, START
        for batch in batches:
            rows: list = []

            def put(turn, role, text, edit):
                nonlocal position, state
                if edit != "K":
                    role = "assistant" if state == USER else "user"
                state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get((role or "")[:1], state)
                position += 1
                rows.append((conversation, position, turn, role, text, edit))

            def insert():
                nonlocal at
                while audit[at:at + 1] == "I":
                    put(None, None, "", "I")
                    at += 1

            for conv_id, place, turn, role, text, new_audit in zip(*[c.to_pylist() for c in batch.columns]):
                if place < 0:
                    conversation, audit, at, position, state = conv_id, new_audit, 0, 0, START
                else:
                    if audit[at] != "D":
                        put(turn, role, text, audit[at])
                    at += 1
                insert()
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], field.type) for k, field in enumerate(columns)], schema=columns)

    return merged.mapInArrow(repair, result)
