import pytest
from pyspark.sql import functions as F

from cohortcast.llm.mixing import allocate, mix_sources

from .odd_rows import ROWS, no_documents, odd_documents


def shared_out(tree, weights, budget, path=()):
    """Plain recursive version: fill the tightest siblings first, then split the rest by weight."""
    if not isinstance(tree, dict):
        return {path: min(budget, tree)}
    capacity = lambda t: sum(map(capacity, t.values())) if isinstance(t, dict) else t
    listed = {k: weights[*path, k] for k in tree if (*path, k) in weights}
    per_token = sum(listed.values()) / sum(capacity(tree[k]) for k in listed) if listed else None
    left = {k: listed.get(k, per_token * capacity(tree[k]) if listed else 1.0) for k in tree}
    given = {}
    while left:
        full = [k for k in left if capacity(tree[k]) <= budget * left[k] / sum(left.values()) + 1e-9]
        if not full:
            given |= {k: budget * w / sum(left.values()) for k, w in left.items()}
            break
        for k in full:
            given[k] = capacity(tree[k])
        budget -= sum(given[k] for k in full)
        left = {k: w for k, w in left.items() if k not in full}
    return {p: v for k in tree for p, v in shared_out(tree[k], weights, given[k], (*path, k)).items()}


@pytest.mark.parametrize("budget", [10.0, 900.0, 1500.0, 5000.0])
def test_shortages_go_to_siblings_first(spark, budget):
    tree = {"web": {"en": {"a": 500, "b": 40}, "de": {"c": 30}}, "books": {"en": {"d": 900}, "fr": {"e": 5, "f": 5}, "": {"g": 300}}, "odd": {"": {"h": 400}}}
    weights = {("web",): 0.7, ("books",): 0.3, ("web", "en"): 0.5, ("web", "de"): 0.5, ("books", "en"): 0.6, ("books", "fr"): 0.4}
    leaves = [([d, l, s], n) for d, ls in tree.items() for l, ss in ls.items() for s, n in ss.items()]
    out = allocate(spark.createDataFrame(leaves, "path array<string>, tokens bigint"), 3, weights, budget, 1).collect()
    assert {tuple(r.path): r.target for r in out} == pytest.approx(shared_out(tree, weights, budget))


def test_mixture_meets_its_weights_with_whole_epochs_and_a_prefix(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("t"), "id").alias("text"), (F.col("id") % 7 + 1).alias("n"),
        F.when(F.col("id") < 2500, "big").otherwise("small").alias("source"))
    mix = lambda seed: mix_sources(docs, [F.col("source")], {("big",): 0.6, ("small",): 0.4}, F.col("n"), seed=seed)
    rows = mix(0).collect()
    total = 4 * 3000
    tokens = {s: sum(r.n_tokens * r.epochs for r in rows if r.source == s) for s in ("big", "small")}
    budget = docs.agg(F.sum("n")).first()[0]
    assert total * 0.99 < budget < total * 1.01
    assert 0 <= 0.6 * budget - tokens["big"] <= 7 and 0 <= 0.4 * budget - tokens["small"] <= 7
    assert {r.epochs for r in rows if r.source == "big"} == {1} and {r.epochs for r in rows if r.source == "small"} == {2, 3}
    again = {r.doc_id: r.epochs for r in mix(0).collect()}
    assert again == {r.doc_id: r.epochs for r in rows} != {r.doc_id: r.epochs for r in mix(1).collect()}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    words = F.regexp_count("text", F.lit(r"\S+"))
    out = mix_sources(docs, [F.col("lang"), F.col("source")], {}, words, budget=1e9)
    assert set(out.columns) == set(docs.columns)
    assert out.count() == sum(bool((r[1] or "").split()) for r in ROWS) and {r.epochs for r in out.collect()} == {4}
    assert mix_sources(no_documents(spark), [F.col("source")], {}, words).count() == 0
