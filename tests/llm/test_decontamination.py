import random
from functools import reduce

import numpy as np

from cohortcast.llm import decontamination as dc

from .odd_rows import LONG, ROWS, no_documents, odd_documents


def test_planted_items_are_found_and_nothing_else(spark, monkeypatch):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(rng.randrange(1, 5)))
    prose = lambda n: " ".join(word() for _ in range(n))
    items = [(k, f"{prose(n)}?\n{prose(6)}.") for k, n in enumerate([8, 20, 45, 150, 30, 12])] + [(90, None), (91, ""), (92, "...")]
    docs, want = [], set()
    for k in range(120):
        text = prose(rng.randrange(0, 300))
        if k % 3 == 0:
            item = items[k % 6 + (k % 2)]
            text = f"{text} {item[1].upper() if k % 4 else item[1]} {prose(rng.randrange(0, 90))}"
            want.add((k, item[0]))
        docs.append((k, text))
    docs.append((500, items[1][1].split("?")[0]))  # the question without its answer
    docs.append((501, LONG + " " + items[2][1]))
    want.add((501, 2))
    frame, benchmark = spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")
    for size in (dc.INDEX_CHARS, 300):  # in one index, and dealt to several
        monkeypatch.setattr(dc, "INDEX_CHARS", size)
        found = {(r.doc_id, leak.item) for r in dc.find_leaks(frame, benchmark).collect() for leak in r.leaks}
        assert found == want
    assert {r.doc_id for r in dc.drop_leaks(frame, benchmark).collect()} == {d for d, _ in docs} - {d for d, _ in want}


def test_retrieval_equals_scoring_every_passage_against_every_item():
    rng = random.Random(4)
    word = lambda: f"w{min(int(rng.paretovariate(0.6)), 900)}"
    texts = [" ".join(word() for _ in range(rng.randrange(1, 90))) for _ in range(200)]
    index = dc.build_index(list(range(200)), texts, 0.4)
    docs = [" ".join([*(word() for _ in range(40)), *t.split()[: rng.randrange(1, 90)], *(word() for _ in range(20))]) for t in texts]
    words, rows = [], []
    for k, doc in enumerate(docs):
        words.append(dc.read_items([doc])[0][1])
        rows += [k] * len(words[-1])
    want, start = set(), 0
    for doc in words:
        for at in range(0, len(doc), dc.SEGMENT):
            stop = min(at + 2 * dc.SEGMENT, len(doc))
            held = set(np.searchsorted(index.words, doc[at:stop][np.isin(doc[at:stop], index.words)]).tolist())
            scores = [sum(w for m, w in zip(ms, ws) if m in held) for ms, ws in zip(index.members.tolist(), index.weights.tolist())]
            want |= {(start + at, start + stop, k) for k, score in enumerate(scores) if score >= 0.4}
        start += len(doc)
    assert dc.candidates(index, np.concatenate(words), np.array(rows), 0.4) == want and len(want) > 200


def test_statistics_do_not_depend_on_how_the_benchmark_is_split():
    texts = [f"item {k} has some words like {k % 7} and {k % 3}" for k in range(60)]
    known = reduce(dc.added, map(dc.count_words, (texts[:10], texts[10:11], [], texts[11:])))
    whole, part = dc.build_index(texts, texts, 0.6), dc.build_index(texts[:5], texts[:5], 0.6, known)
    assert np.allclose(np.sort(whole.weights[:5]), np.sort(part.weights))


def test_odd_rows(spark):
    docs = odd_documents(spark)
    benchmark = spark.createDataFrame([("q", "And a second line of its own.")], "item_id string, text string")
    found = dc.find_leaks(docs, benchmark).collect()
    assert len(found) == len(ROWS) and sum(len(r.leaks) for r in found) == 3
    assert dc.drop_leaks(docs, benchmark.where("false")).count() == len(ROWS)
    assert dc.drop_leaks(docs, benchmark).columns == docs.columns
    assert dc.find_leaks(no_documents(spark), benchmark).count() == 0
