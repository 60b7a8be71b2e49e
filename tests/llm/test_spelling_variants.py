import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortcast.llm.spelling_variants import count_words, group_variants


def one_edit(a, b):
    """Whether two words differ by one inserted, deleted or replaced code point."""
    if len(a) > len(b):
        a, b = b, a
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (len(a) == len(b) and a[same + 1:] == b[same + 1:] or len(a) + 1 == len(b) and a[same:] == b[same + 1:])


def expected(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 10 * n else None
    out = {}
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, n, len(near[word]), counts.get(form[word]))
    return out


@pytest.mark.parametrize("shard_letters", [2_000_000, 700])
def test_equals_comparing_all_words(spark, shard_letters):
    chance, counts = random.Random(3), Counter()
    while len(counts) < 700:
        word = "".join(chance.choices("aabé\U0001F600z", k=chance.randrange(7, 10)))
        counts[word] = counts.get(word) or 10 ** chance.randrange(0, 5) + chance.randrange(3)
        if chance.random() < 0.7:
            k = chance.randrange(len(word))
            counts[word[:k] + chance.choice("ab") + word[k + chance.randrange(2):]] = 2 + chance.randrange(50)
    counts |= {"a" * 20_000: 500, "a" * 20_001: 5, "short": 9}
    rows = spark.createDataFrame(list(counts.items()), "word string, n long").withColumns({c: F.lit("other") for c in ("root", "near", "parts")})
    found = {r[0]: tuple(r)[1:] for r in group_variants(rows, shard_letters=shard_letters).collect()}
    assert found == expected({w: n for w, n in counts.items() if len(w) >= 7})


def test_odd_rows(spark):
    tokens = spark.createDataFrame([("lettuce",), ("lettuce",), ("lettuces",), (None,), ("",), ("pear",), ("pear",)], "word string")
    assert [tuple(r) for r in count_words(tokens).collect()] == [("lettuce", 2)]
    assert [tuple(r) for r in group_variants(count_words(tokens)).collect()] == [("lettuce", None, "lettuce", 2, 0, None)]
    assert group_variants(count_words(tokens.limit(0))).count() == 0
