"""Tokens per section: encode each document once and attribute its tokens to sections by their offsets.

Encoding sections on their own would count other tokens than the model sees, because a token can
reach across a boundary.  Here the whole text is encoded, the tokens' lengths give their places in
the text, and each token goes to one section by a stated rule, so the sections' counts add up.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: How byte-level BPE vocabularies of this kind split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
SECTIONS = "array<struct<start:bigint,end:bigint,n_tokens:bigint>>"
RULES = ("start", "most")


@lru_cache(maxsize=2)
def encoder(ranks: bytes, pattern: str = PATTERN):
    """(encoding, byte length of each token id) for a vocabulary file's contents, one per Python process."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(table.values()) + 1, np.int64)
    for token, rank in table.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("sections", pat_str=pattern, mergeable_ranks=table, special_tokens={}), lengths


def owners(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> np.ndarray:
    """The section of each token; sections and tokens both cover the text without gaps.

    "start": the section that holds the token's first byte.  "most": the section that holds most of
    its bytes, the earlier one if two hold as many.
    """
    starts = np.concatenate(([0], token_ends[:-1]))
    first = np.searchsorted(section_ends, starts, "right")
    last = np.searchsorted(section_ends, token_ends, "left")
    if rule == "most":
        for k in np.flatnonzero(first < last):  # only tokens across a boundary
            edges = np.clip(np.concatenate(([0], section_ends))[first[k]:last[k] + 2], starts[k], token_ends[k])
            first[k] += int(np.argmax(np.diff(edges)))
    return first


def section_tokens(text: str, encoding, lengths: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """(section ends in code points, tokens per section); a section is a line with its line feed."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ends = np.flatnonzero(data == 0x0A) + 1
    if not len(ends) or ends[-1] < len(data):
        ends = np.append(ends, len(data))
    token_ends = np.cumsum(lengths[encoding.encode_to_numpy(text, disallowed_special=())])
    counts = np.bincount(owners(token_ends, ends, rule), minlength=len(ends))
    return np.cumsum((data & 0xC0) != 0x80)[ends - 1], counts


def count_section_tokens(docs: DataFrame, text: str = "text", vocabulary: str | None = None,
                         rule: str = "start") -> DataFrame:
    """``docs`` with ``n_tokens`` of the whole text and ``sections``, an array of (start, end, n_tokens).

    Sections are the lines of the text, in code points, the end exclusive and the line feed included.
    ``vocabulary`` is a rank file of a byte-level BPE tokenizer, by default the one in the folder
    that TOKENIZER_DIR names; Spark's driver reads it and ships it to the tasks.  Null and empty
    texts have no tokens and no sections; existing columns of the two names are replaced.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    @arrow_udf(SECTIONS)
    def counted(texts: pa.Array) -> pa.Array:
        encoding, lengths = encoder(ranks.value)
        found = [section_tokens(t or "", encoding, lengths, rule) for t in texts.to_pylist()]
        sizes = np.array([len(ends) for ends, _ in found], np.int64)
        ends = np.concatenate([ends for ends, _ in found]) if found else np.zeros(0, np.int64)
        starts = np.concatenate([np.concatenate(([0], e[:-1])) for e, _ in found if len(e)] or [np.zeros(0)]).astype(np.int64)
        tokens = np.concatenate([n for _, n in found]).astype(np.int64) if found else np.zeros(0, np.int64)
        values = pa.StructArray.from_arrays([pa.array(starts), pa.array(ends), pa.array(tokens)], ["start", "end", "n_tokens"])
        return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), values)

    total = F.aggregate("sections", F.lit(0).cast("long"), lambda n, s: n + s["n_tokens"])
    return docs.withColumn("sections", counted(F.col(text))).withColumn("n_tokens", total)
