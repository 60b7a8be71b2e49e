import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cohortcast.llm.fingerprints import SAMPLES, add_fingerprints, likeness

from .odd_rows import ROWS, no_documents, odd_documents


def jaccard(a, b):
    a, b = (Counter(re.findall(r"\w+", t.lower())) for t in (a, b))
    return (a & b).total() / (a | b).total()


def test_agreement_estimates_the_weighted_jaccard_similarity(spark):
    chance, rows = np.random.default_rng(2), []
    for k in range(600):
        words = chance.zipf(1.3, 300) % 5000
        changed = np.where(chance.random(300) < k / 600, chance.zipf(1.3, 300) % 5000, words)
        rows.append((" ".join(f"w{k}x{w}" for w in words), " ".join(f"W{k}x{w}," for w in changed)))
    docs = add_fingerprints(add_fingerprints(spark.createDataFrame(rows, "text string, other string"), "text", "a"), "other", "b")
    out = docs.select("text", "other", likeness("a", "b").alias("found")).collect()
    errors = np.array([r.found - jaccard(r.text, r.other) for r in out])
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.5 / SAMPLES**0.5 and abs(errors).max() < 0.2


def test_equal_texts_get_equal_fingerprints_in_any_company(spark):
    text = "The same words, in a text of its own."
    alone = add_fingerprints(spark.createDataFrame([(text,)], "text string")).first().fingerprint
    many = spark.range(3000).select(F.when(F.col("id") % 100 == 0, text).otherwise(F.concat(F.lit("Number "), "id", F.lit(" and words"))).alias("text"))
    found = {r.fingerprint for r in add_fingerprints(many).where(F.col("text") == text).collect()}
    assert found == {alone} and len(alone) == 4 * SAMPLES


def test_odd_rows(spark):
    docs = odd_documents(spark).withColumn("fingerprint", F.lit(0))
    out = add_fingerprints(docs)
    assert out.columns == docs.columns and out.count() == len(ROWS)
    prints = {(r.doc_id, r.text): r.fingerprint for r in out.collect()}
    assert all(bool(p) == bool(text) for (_, text), p in prints.items())
    assert prints[1, ROWS[0][1]] == prints[8, ROWS[0][1]] and prints[5, "...!!!"] != prints[4, " \t\n\r\n "]
    pairs = spark.createDataFrame([("", ""), ("", "ab" * 8), (None, ""), ("ab" * 8, "ab" * 8)], "a string, b string")
    assert [r[0] for r in pairs.select(likeness("a", "b")).collect()] == [1, 0, None, 1]
    assert add_fingerprints(no_documents(spark)).count() == 0
