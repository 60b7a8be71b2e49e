import heapq
import random
from collections import defaultdict

from pyspark.sql import functions as F

from cohortcast.llm.conversation_repair import PIECE, apply_repairs, cheapest, find_repairs, order_turns, parsed

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
NEXT, STATE = {0: "su", 1: "u", 2: "a", 3: "u"}, {"s": 1, "u": 2, "a": 3}
NAMES = {"u": "user", "a": "assistant"}


def faults_of(turns):
    seen, out = set(), []
    for role, text in turns:
        body = (text or "").rstrip(" \t\n\x0b\f\r")
        out.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest_path(turns):
    """(cost, audit, repaired turns) by a shortest-path search over single edits."""
    faults, heap, done = faults_of(turns), [(0, "", 0, 0, ())], set()
    while heap:
        cost, audit, at, state, out = heapq.heappop(heap)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns) and state in (0, 3):
            return cost, audit, list(out)
        for r in set(NEXT[state]) & set("ua"):
            heapq.heappush(heap, (cost + 5, audit + "I", at, STATE[r], (*out, (NAMES[r], ""))))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, state, out))
            if faults[at] in (None, "truncated"):
                more = cost + 5 * (faults[at] is not None)
                if role and role[0] in NEXT[state]:
                    heapq.heappush(heap, (more, audit + "K", at + 1, STATE[role[0]], (*out, (role, text))))
                for r in set(NEXT[state]) & set("ua"):
                    heapq.heappush(heap, (more + 1, audit + "R", at + 1, STATE[r], (*out, (NAMES[r], text))))


def test_cheapest_repair_equals_a_shortest_path_search(spark):
    # Invented chat turns with deliberate faults.
    chance, rows = random.Random(5), []
    for conv in range(400):
        for turn in range(chance.randrange(0, 9)):
            rows.append((conv, chance.choice([turn, turn, turn + 1, None]), chance.choice(["user", "assistant", "system", "tool", None]),
                         chance.choice(["Yes.", "No!", "Well", "", " \n", None, f"Number {turn}.", f"Turn {turn}?"])))
    chance.shuffle(rows)
    convs = defaultdict(list)
    for conv, turn, role, text in rows:
        convs[conv].append((turn, role, text))
    ordered = order_turns(spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("other") for c in ("place", "audit", "code", "position")}))
    repairs = find_repairs(ordered)
    found, repaired = {r.conv_id: r for r in repairs.collect()}, defaultdict(list)
    for r in sorted(apply_repairs(ordered, repairs).collect(), key=lambda r: r.position):
        repaired[r.conv_id].append((r.role, r.text))
    assert set(found) == set(convs)
    for conv, turns in convs.items():
        turns.sort(key=lambda t: [(v is not None, v or 0 if k == 0 else v or "") for k, v in enumerate(t)])
        numbers, turns = [t[0] for t in turns if t[0] is not None], [t[1:] for t in turns]
        cost, audit, want = cheapest_path(turns)
        r, faults = found[conv], faults_of(turns)
        assert (r.cost, r.audit, repaired[conv]) == (cost, audit, want), conv
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        initials = [(role or "?")[0] for role, _ in turns]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_long_conversation_is_repaired_across_pieces(spark):
    turns = spark.range(3 * PIECE).select(F.lit(None).cast("bigint").alias("conv_id"), F.col("id").alias("turn"),
                                          F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
                                          F.concat(F.lit("Turn "), F.col("id"), F.lit(".")).alias("text")).where("turn <> 5001")
    ordered = order_turns(turns)
    repairs = find_repairs(ordered)
    found = repairs.first()
    assert (found.gaps, found.illegal, found.cost, len(found.audit)) == (1, 1, 2, 3 * PIECE - 1) and found.audit.count("D") == 1
    assert apply_repairs(ordered, repairs).count() == 3 * PIECE - 2


def test_every_split_of_a_span_gives_the_same_cell():
    assert cheapest(parsed("")) == (0, "")
    assert cheapest(parsed("u0a0")) == (0, "KK")
    assert cheapest(parsed("a0")) == (2, "D")


def test_no_conversations(spark):
    ordered = order_turns(spark.createDataFrame([], SCHEMA))
    assert find_repairs(ordered).count() == 0 and apply_repairs(ordered, find_repairs(ordered)).count() == 0
