"""Language-model scoring, toxicity severity and token counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortcast.llm import lm_scoring
from cohortcast.llm import token_counts as tc
from cohortcast.llm.lm_scoring import cross_entropy_difference
from cohortcast.llm.toxicity import fit_severity, score_severity

from .odd_rows import ROWS, no_documents, odd_documents


def test_losses_equal_a_plain_bigram_model(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "CHUNK_BYTES", 100)  # so that few documents make many chunks and ranges
    rng = random.Random(7)
    docs = [(k, " ".join(rng.choice("abcde" if k % 2 else "defgh") for _ in range(rng.randrange(0, 30)))) for k in range(40)]
    out = cross_entropy_difference(spark.createDataFrame(docs, "doc_id int, text string"), F.col("doc_id") % 4 == 1).collect()
    pairs = lambda text: list(zip(["<s>", *text.split()], text.split()))
    vocabulary = len({w for _, t in docs for w in t.split()})
    models = {name: [p for k, t in docs if name == "all" or k % 4 == 1 for p in pairs(t)] for name in ("all", "target")}
    for r in out:
        for name, loss in (("target", r.target_loss), ("all", r.background_loss)):
            both, words, before = Counter(models[name]), Counter(w for _, w in models[name]), Counter(b for b, _ in models[name])
            scale = len(models["target"]) / len(models[name])
            own = name == "all" or r.doc_id % 4 == 1
            total = len(models["target"])
            losses = []
            for b, w in pairs(r.text):
                alone = (max(words[w] - own, 0) * scale + 0.01) / (total + 0.01 * vocabulary)
                losses.append(-math.log((max(both[b, w] - own, 0) * scale + 2 * alone) / (max(before[b] - own, 0) * scale + 2)))
            assert loss == (pytest.approx(sum(losses) / len(losses), rel=1e-9) if losses else None)
    good = [r.loss_difference for r in out if r.doc_id % 2 and r.n_scored_words > 5]
    bad = [r.loss_difference for r in out if not r.doc_id % 2 and r.n_scored_words > 5]
    assert max(good) < min(bad)


def test_severity_on_held_out_texts(spark):
    rng = random.Random(3)
    insults = ["zorp", "blarg", "quux", "snerf", "drib", "glonk"]  # made-up insults
    docs = []
    for k in range(3000):
        words = [f"w{int(rng.paretovariate(0.7)) % 3000}" for _ in range(60)]
        grade = rng.choice([0, 0, 0, 0, 1, 2, 3])
        words += rng.sample(insults, (0, 1, 3, 5)[grade])
        docs.append((k, " ".join(words), grade))
    frame = spark.createDataFrame(docs, "doc_id int, text string, grade int")
    model = fit_severity(frame.where("doc_id < 2000"), frame, label="grade")
    rows = score_severity(frame.where("doc_id >= 2000"), model).collect()
    assert np.mean([r.is_toxic == (r.grade > 0) for r in rows]) > 0.97
    assert np.mean([abs(r.expected_severity - r.grade) for r in rows]) < 0.3
    assert list(model[2]) == sorted(model[2]) and len(model[2]) == 3


def plain_counts(text, tokens, rule):
    """Tokens per line, one token at a time."""
    lines = text.encode().splitlines(keepends=True) if "\r" not in text else None
    edges = np.cumsum([0] + [len(x) for x in lines])
    counts, at = [0] * len(lines), 0
    for token in tokens:
        held = [min(at + len(token), b) - max(at, a) for a, b in zip(edges, edges[1:])]
        counts[held.index(max(held)) if rule == "most" else next(k for k, h in enumerate(held) if h > 0)] += 1
        at += len(token)
    return counts


@pytest.mark.parametrize("rule", tc.RULES)
def test_section_counts_equal_a_plain_attribution(spark, rule):
    import os
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tc.VOCABULARY), "rb") as file:
        encoding, _ = tc.encoder(file.read())
    rng = random.Random(1)
    texts = ["".join(rng.choice(["word ", "é", "\n", "\n\n", " \n ", "  ", "x1", "\U0001F600", "."]) for _ in range(40)) for _ in range(200)]
    for r in tc.count_section_tokens(spark.createDataFrame([(t,) for t in texts], "text string"), rule=rule).collect():
        tokens = [encoding.decode_single_token_bytes(t) for t in encoding.encode_ordinary(r.text)]
        assert r.n_tokens == len(tokens) and [s.n_tokens for s in r.sections] == plain_counts(r.text, tokens, rule)
        assert "".join(r.text[s.start:s.end] for s in r.sections) == r.text


def test_odd_rows(spark):
    docs, none = odd_documents(spark), no_documents(spark)
    assert set(tc.count_section_tokens(docs).columns) == set(docs.columns)
    counted = {r.doc_id: r for r in tc.count_section_tokens(docs).collect()}
    assert counted[2].n_tokens == counted[3].n_tokens == 0 and counted[3].sections == [] and counted[6].n_tokens > 200_000
    scored = cross_entropy_difference(docs, F.col("doc_id") == 1).collect()
    assert len(scored) == len(ROWS) and all((r.target_loss is None) == (r.n_scored_words == 0) for r in scored)
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1), (3, 0)], "doc_id bigint, toxic int")
    assert score_severity(docs, fit_severity(docs, labels)).count() == len(ROWS)
    assert score_severity(none, fit_severity(none, labels.where("false"))).count() == 0
    assert cross_entropy_difference(none, F.lit(True)).count() == tc.count_section_tokens(none).count() == 0
