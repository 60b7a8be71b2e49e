"""Personal data in text: patterns propose spans, checksums confirm them, nearby words adjust a score.

Four kinds are reported whenever their pattern and validity rule hold (email, ip, card, phone).
Two more kinds depend on evidence: bank account numbers need a valid mod-97 checksum, and national
phone numbers, which look like any digit group, need a telling word nearby.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "local_phone")
SPANS = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"

# Emails are found from their "@" on; the name before it is read backwards, so long words cost nothing.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
#: Characters of a bank account number by country.
_IBAN_LENGTHS = {country: int(n) for n, countries in {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
_LOCAL_PHONE = re.compile(r"(?<![0-9A-Za-z+.-])\(?0?[0-9]{2,4}\)?(?:[ -][0-9]{2,4}){2,4}(?![0-9A-Za-z]|[.-][0-9])")

#: Confidence of a confirmed span without any context.
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.8, "iban": 0.9, "local_phone": 0.2}
#: Words that raise the confidence when they stand nearby.
CONTEXT = {
    "email": re.compile(r"\b(?:e-?mail|mail|contact|write|kontakt|correo|courriel)\b", re.I),
    "ip": re.compile(r"\b(?:ip|host|server|address|login|client)\b", re.I),
    "card": re.compile(r"\b(?:card|credit|debit|visa|mastercard|payment|karte|tarjeta|carte)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|call|mobile|cell|fax|telefon|tel[eé]fono|t[eé]l[eé]phone)\b", re.I),
    "iban": re.compile(r"\b(?:iban|account|bank|transfer|konto|cuenta|compte)\b", re.I),
}
CONTEXT["local_phone"] = CONTEXT["phone"]
#: Words that lower it: the number names a thing, not a person.
AGAINST = re.compile(r"\b(?:version|isbn|issn|order|invoice|page|figure|example|serial)\b", re.I)
NEAR = 40


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international bank account number has valid check digits."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str):
    free = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _NAME:
            start -= 1
        if start < m.start():
            free = m.end()
            yield start, free


def _accounts(text: str):
    """Bank account numbers; words in capitals that follow a number are not part of it."""
    m = _IBAN.search(text)
    while m:
        proposed, at = m.group(), m.start() + 1
        ends = [len(proposed), *(k for k in range(len(proposed) - 1, 0, -1) if proposed[k] == " ")]
        sizes = {end: end - proposed.count(" ", 0, end) for end in ends}
        prescribed = _IBAN_LENGTHS.get(proposed[:2])
        for end in ends:
            if (sizes[end] == prescribed if prescribed else 15 <= sizes[end] <= 34) and mod97(proposed[:end].replace(" ", "")):
                at = m.start() + end
                yield m.start(), at
                break
        m = _IBAN.search(text, at)


def _proposals(text: str):
    """(kind, start, end) of the confirmed spans of every kind."""
    for start, end in _emails(text) if "@" in text else ():
        yield "email", start, end
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m.group().split(".")]
        if all(len(p) < 4 and int(p) <= 255 for p in parts):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m.group().replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                yield "card", *m.span()
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(c.isdigit() for c in m.group()) <= 15:
            yield "phone", *m.span()
    for start, end in _accounts(text):
        yield "iban", start, end
    for m in _LOCAL_PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m.group()) <= 12:
            yield "local_phone", *m.span()


def find_spans(text: str | None, threshold: float = 0.5) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) in order of start, then kind; offsets count code points, the end is exclusive.

    Base kinds are always reported.  Other kinds need a score of ``threshold`` and no overlap with a
    base span.
    """
    found, text = [], text or ""
    for kind, start, end in _proposals(text):
        around = text[max(0, start - NEAR):start] + " " + text[end:end + NEAR]
        score = PRIOR[kind] + 0.4 * bool(CONTEXT[kind].search(around)) - 0.3 * bool(AGAINST.search(around))
        found.append((kind, start, end, round(min(1.0, max(0.0, score)), 2)))
    if any(kind not in BASE_KINDS for kind, *_ in found):
        taken = sorted((s, e) for kind, s, e, _ in found if kind in BASE_KINDS)
        free = lambda s, e: not any(a < e and s < b for a, b in taken)
        found = [x for x in found if x[0] in BASE_KINDS or x[3] >= threshold and free(x[1], x[2])]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def find_personal_data(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` with an array column ``personal_data`` of (kind, start, end, score) found in the whole text.

    Null and empty texts have no spans; an existing column of that name is replaced.
    """

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(t, threshold)]
                          for t in texts], dtype=object)

    return docs.withColumn("personal_data", spans(F.col(text)))


def mask_personal_data(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` with every span of ``text`` replaced by its kind in angle brackets; null texts stay null."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            parts, at = [], 0
            for kind, start, end, _ in find_spans(t, threshold):
                if start >= at:
                    parts += [t[at:start], f"<{kind}>"]
                at = max(at, end)
            out.append(None if t is None else "".join(parts) + t[at:])
        return pd.Series(out, dtype=object)

    return docs.withColumn(text, masked(F.col(text)))


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
