"""All names, numbers and addresses here are made up for the tests."""

import random
import re

from cohortcast.llm.personal_data import BASE_KINDS, find_personal_data, find_spans, luhn, mask_personal_data, mod97

from .odd_rows import ROWS, no_documents, odd_documents

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    valid = {"email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m[0].split(".")),
             "card": lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m)), "phone": lambda m: 10 <= len(digits(m)) <= 15}
    found = [(kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if valid[kind](m)]
    return sorted(found, key=lambda s: (s[1], BASE_KINDS.index(s[0])))


def test_base_spans_equal_the_plain_patterns():
    rng = random.Random(2)
    pieces = ["a", "é", " ", "@", ".", "-", "+", "1", "25", "7.8.9", "x@y.de", "+1 (", ")", "4111 1111 1111 1111", "\n", "0", "%"]
    for _ in range(20000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 25)))
        assert [s[:3] for s in find_spans(text) if s[0] in BASE_KINDS] == plain(text), text


def test_checksums_and_context():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82WEST12345698765432") and not mod97("GB82WEST12345698765433")
    assert [s[0] for s in find_spans("transfer to GB82 WEST 1234 5698 7654 32 today")] == ["iban"]
    assert find_spans("GB82 WEST 1234 5698 7654 33") == []
    assert [s[0] for s in find_spans("call me: 030 555 0123 45")] == ["local_phone"]
    assert find_spans("lines 030 555 0123 45 of the table") == []
    near, far = find_spans("credit card 4111111111111111")[0], find_spans("4111111111111111")[0]
    assert near[3] > far[3]


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "a." * 100_000 + "@", "+1" + "(" * 200_000, "1.1" * 100_000, "@a.b" * 50_000):
        find_spans(text)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert find_personal_data(docs).count() == len(ROWS) and set(find_personal_data(docs).columns) == set(docs.columns)
    assert find_personal_data(no_documents(spark)).count() == 0
    masked = mask_personal_data(spark.createDataFrame([("mail me@site.org now",), (None,), ("",)], "text string"))
    assert [r.text for r in masked.collect()] == ["mail <email> now", None, ""]


def test_account_numbers_before_words_in_capitals():
    # Account numbers from public format examples, in sentences made up for the test.
    for number in ("DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19", "NO93 8601 1117 947"):
        for after in (" BIC COBADEFFXXX", " BIC", "", ", please", " DE89 3704 0044 0532 0130 00"):
            text = f"Pay to IBAN {number}{after}"
            found = [text[s:e] for kind, s, e, _ in find_spans(text) if kind == "iban"]
            assert found == [number] + [after.strip()] * after.startswith(" DE")
