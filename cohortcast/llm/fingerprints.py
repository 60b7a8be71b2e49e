"""Document fingerprints by consistent weighted sampling.

A text's terms are its words, weighted by how often they occur.  For each of its samples, every term
draws a gamma-distributed step and scale and a uniform offset, always the same ones for the same term.
They turn the term's weight into a level and a rank, and the term with the least rank is the sample.
Two texts agree on a sample with a probability equal to the generalised Jaccard similarity of their
weighted terms: the sum of the lesser weights divided by the sum of the greater ones.

A sample is kept as 16 bits of its term and level.  The fingerprint is their hexadecimal text, so it
can be stored, joined and compared without the document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

from .text import ALPHANUMERIC, blocks, hash_spans, mix, spans

SAMPLES = 128
DIGITS = 4
#: Texts worked on at once: the more, the fewer words are drawn for again.
BLOCK_BYTES = 1 << 22
_STEP = np.uint64(0x9E3779B97F4A7C15)


def draws(terms: np.ndarray, sample: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per term, its gamma(2, 1) step, the logarithm of its gamma(2, 1) scale and its uniform offset for one sample."""
    first = mix(terms + np.uint64((2 * sample + 1) * int(_STEP) % 2**64))
    second = mix(first + _STEP)
    uniform = lambda bits: ((bits & np.uint64(0x7FFFFF)).astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-23)
    gamma = lambda bits: -np.log(uniform(bits) * uniform(bits >> np.uint64(23)))
    return gamma(first), np.log(gamma(second)), (first >> np.uint64(46)).astype(np.float32) * np.float32(2.0**-18)


def sampled(terms: np.ndarray, weights: np.ndarray, firsts: np.ndarray, samples: int) -> np.ndarray:
    """16-bit samples, one row per text.  ``terms`` and ``weights`` are in text order; ``firsts`` are where texts begin."""
    # A term draws the same numbers in every text, so each distinct one is worked out once.
    vocabulary, of_term = np.unique(terms, return_inverse=True)
    levels, of_weight = np.unique(weights, return_inverse=True)
    pairs, of_pair = np.unique(of_term * len(levels) + of_weight, return_inverse=True)
    term, log_weight = pairs // len(levels), np.log(levels.astype(np.float32))[pairs % len(levels)]
    out = np.empty((len(firsts), samples), np.uint16)
    number = np.arange(len(pairs), dtype=np.int64)
    for k in range(samples):
        step, log_scale, offset = (d[term] for d in draws(vocabulary, k))
        level = np.floor(log_weight / step + offset)
        rank = (log_scale - step * (level - offset + 1)).view(np.int32)
        rank = rank ^ ((rank >> 31) & 0x7FFFFFFF)  # bits of a number in the order of its value
        # Of equal ranks the term with the least hash wins, whatever else stands in the block.
        order = (rank.astype(np.int64) << 32) + number
        least = np.minimum.reduceat(order[of_pair], firsts) & 0xFFFFFFFF
        bits = mix(vocabulary[term[least]] + level[least].astype(np.int64).astype(np.uint64) * _STEP)
        out[:, k] = (bits >> np.uint64(48)).astype(np.uint16)
    return out


def fingerprint(text: Column | str, samples: int = SAMPLES) -> Column:
    """Fingerprint of a text column.

    Case and punctuation don't matter.  A text without words counts as one term of its own; null and
    empty texts have an empty fingerprint.
    """
    @arrow_udf("string")
    def prints(texts: pa.Array) -> pa.Array:
        out: list[str] = []
        for data, offsets in blocks(texts, lower=True, limit=BLOCK_BYTES):
            starts, ends, rows = spans(data, offsets, ALPHANUMERIC)
            wordless = np.setdiff1d(np.flatnonzero(np.diff(offsets)), rows)
            words = np.concatenate((hash_spans(data, starts, ends), hash_spans(data, offsets[wordless], offsets[wordless + 1])))
            rows = np.concatenate((rows, wordless))
            order = np.lexsort((words, rows))
            words, rows = words[order], rows[order]
            new = np.flatnonzero(np.concatenate(([True], (words[1:] != words[:-1]) | (rows[1:] != rows[:-1])))) if len(rows) else rows
            found = [""] * (len(offsets) - 1)
            if len(rows):
                weights = np.diff(np.append(new, len(rows)))
                texts_of, firsts = np.unique(rows[new], return_index=True)
                digits = sampled(words[new], weights, firsts, samples).astype(">u2").tobytes().hex()
                width = DIGITS * samples
                for k, row in enumerate(texts_of.tolist()):
                    found[row] = digits[k * width:(k + 1) * width]
            out += found
        return pa.array(out, pa.string())

    return prints(F.col(text) if isinstance(text, str) else text)


@arrow_udf(DoubleType())
def _agreement(left: pa.Array, right: pa.Array) -> pa.Array:
    out = []
    for a, b in zip(left.to_pylist(), right.to_pylist()):
        if a is None or b is None:
            out.append(None)
        elif len(a) != len(b) or a == b:
            out.append(float(a == b))
        else:
            a, b = (np.frombuffer(x.encode(), np.uint32) for x in (a, b))  # four digits at a time
            out.append(float((a == b).mean()))
    return pa.array(out, pa.float64())


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimated generalised Jaccard similarity of two fingerprinted texts, from 0 to 1.

    With s samples its standard error is at most 0.5 / sqrt(s).  Two empty fingerprints are alike (1), an
    empty one is unlike any other (0), and null fingerprints give null.
    """
    return _agreement(*[F.col(c) if isinstance(c, str) else c for c in (left, right)])


def add_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint", samples: int = SAMPLES) -> DataFrame:
    """``docs`` with the fingerprint of each text; an existing column ``name`` is replaced."""
    return docs.withColumn(name, fingerprint(text, samples))
