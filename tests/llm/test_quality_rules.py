import math
import random
import re
from collections import Counter

import pytest

from cohortcast.llm.quality_rules import fit_label_model, keep_good, rate_quality

from .odd_rows import ROWS, no_documents, odd_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words, seen, copies = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            copies += line in seen
            seen.add(line)
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    held = Counter(windows)
    inside = {j for k, w in enumerate(windows) if held[w] > 1 for j in range(k, k + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(inside)


def test_counts_equal_a_plain_version(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(["a ", "b ", "é", "\n", "#", "a b c d e f g h ", "\x0b", "line\n"]) for _ in range(rng.randrange(80)))
             for _ in range(300)] + [r[1] for r in ROWS]
    rows = rate_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    for r in rows:
        q = r.quality
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == counted(texts[r.doc_id]), texts[r.doc_id][:99]
        assert q.base_failed == (q.n_words < 20 or 100 * q.n_repeat_words > 30 * q.n_words)
        assert not (q.base_failed and q.kept)


def test_junk_is_rejected_and_prose_is_kept(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9)))
    prose = [" ".join(word() for _ in range(120)) + "." for _ in range(90)]
    junk = [" ".join(word() + "###" for _ in range(120)) for _ in range(6)] + [
        " ".join(word().upper() + "!!" for _ in range(120)) for _ in range(6)]
    kept = {r.text for r in keep_good(spark.createDataFrame([(t,) for t in prose + junk], "text string")).collect()}
    assert kept == set(prose)


def test_label_model_recovers_rule_accuracies():
    rng = random.Random(1)
    votes = Counter()
    for _ in range(20000):
        good = rng.random() < 0.9
        votes[tuple(-1 if rng.random() < (0.02 if good else p) else 1 for p in (0.9, 0.8, 0.6))] += 1
    _, odds = fit_label_model([(*v, n) for v, n in sorted(votes.items())])
    for row, p in zip(odds, (0.9, 0.8, 0.6)):
        assert row[0] == pytest.approx(math.log(0.02 / p), abs=0.3) and row[2] == pytest.approx(math.log(0.98 / (1 - p)), abs=0.3)


def test_odd_rows_keep_their_columns(spark):
    docs = odd_documents(spark)
    assert rate_quality(docs).count() == len(ROWS)
    assert keep_good(docs).columns == docs.columns
    assert keep_good(no_documents(spark)).count() == 0
