import random
import re

import numpy as np
import pytest

from cohortcast.llm import near_duplicates as nd
from cohortcast.llm.components import connected_components

from .odd_rows import ROWS, no_documents, odd_documents


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def made_up_texts(seed, families=25):
    """Families of edited copies of made-up texts, some copies exact."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 8)))
    texts = []
    for _ in range(families):
        base = [word() for _ in range(rng.randrange(3, 150))]
        for _ in range(rng.randrange(1, 14)):
            copy = list(base)
            for _ in range(rng.randrange(0, 6)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return texts


def expected_classes(texts):
    sets = [shingles(t) for t in texts]
    links = [(i, k) for i in range(len(texts)) for k in range(i) if sets[i] and len(sets[i] & sets[k]) >= 0.8 * len(sets[i] | sets[k])]
    return roots(range(len(texts)), links)


def test_classes_equal_brute_force(spark):
    texts = made_up_texts(4)
    found = nd.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == expected_classes(texts)


def test_groups_larger_than_one_comparison(spark, monkeypatch):
    rng = random.Random(8)
    base = [f"w{k}" for k in range(200)]
    texts = []
    for _ in range(300):
        copy = list(base)
        copy[rng.randrange(200)] = f"x{rng.random()}"
        texts.append(" ".join(copy))
    monkeypatch.setattr(nd, "GROUP", 64)
    found = nd.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.class_id for r in found} == {0} and {r.class_size for r in found} == {300}


def test_pairs_among_many_pages_of_one_template(spark, monkeypatch):
    rng = random.Random(3)
    template = [f"t{k}" for k in range(150)]
    texts = []
    for page in range(300):
        own = [f"p{page}x{k}" for k in range(45)]
        texts.append(" ".join(template + own))
        own[rng.randrange(45)] = "edited"
        own[rng.randrange(45)] = "again"
        texts.append(" ".join(template + own))
    rng.shuffle(texts)
    monkeypatch.setattr(nd, "GROUP", 32)
    found = nd.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    expected = expected_classes(texts)
    assert len(set(expected.values())) == 300
    assert {r.doc_id: r.class_id for r in found} == expected


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(0)
    items, weights = rng.integers(1, 1 << 50, 300).astype(np.uint64), rng.uniform(1, 9, 300)
    a, b = np.arange(0, 220), np.arange(60, 300)
    rows = np.concatenate((np.zeros(len(a), int), np.ones(len(b), int)))
    at = np.concatenate((a, b))
    signature = nd.signatures(rows, items[at], weights[at], 2, registers=4096)
    assert (signature[0] == signature[1]).mean() == pytest.approx(weights[60:220].sum() / weights.sum(), abs=0.03)


def test_components(spark):
    rng = random.Random(6)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(k, k + 1) for k in range(400, 440)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    nodes = {x for a, b in links if a != b for x in (a, b)}
    assert found == {n: r for n, r in roots(range(500), links).items() if n in nodes}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    found = nd.near_duplicate_classes(docs).collect()
    assert len(found) == len(ROWS)
    assert {r.doc_id for r in found if r.class_id == 1} == {1, 8}
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [r.text or "" for r in kept.collect()]
    assert sorted(texts) == sorted({r[1] or "" for r in ROWS})
    assert nd.drop_near_duplicates(no_documents(spark)).count() == 0
