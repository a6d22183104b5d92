"""Hashes of words and word n-grams, for whole batches of texts at a time.

A word is a run of bytes other than space and the control characters 9 to 13, with
A-Z lower-cased.  All words of a batch are hashed together: one polynomial over the
concatenated UTF-8 bytes is summed up once, and each word's hash is the difference of
two sums, shifted back to the word's start.  No Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
#: Bytes of text hashed at once; a longer single text is hashed whole.
PIECE_BYTES = 2 << 20

_powers = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the longest run so far is kept."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), base, U64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row + 1, bytes, byte offsets) of runs of texts of about ``limit`` bytes.

    Null texts count as empty.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word, position of each text's first word; one more at the end).

    Without ``fold``, A-Z stay as they are.
    """
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    before = np.empty(len(data) + 1, bool)
    before[1:] = blank
    before[offsets] = True  # a text's first byte starts a word, its last byte ends one
    after = np.append(blank, True)
    after[offsets] = True
    starts = np.flatnonzero(~blank & before[:-1])
    ends = np.flatnonzero(~blank & after[1:]) + 1
    lower = data + ((data >= 65) & (data <= 90)) * np.uint8(32) if fold else data
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum((lower.astype(U64) + U64(1)) * _power(_BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power(_UNBASE, len(data) + 1)[starts]
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words within a text, and where each text's begin.

    A text of fewer words has one shingle, its whole sequence; a text without words none.
    """
    n = np.diff(bounds)
    counts = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    out = np.zeros(int(counts.sum()), U64)
    begin = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(len(out)) - np.repeat(begin[:-1], counts) + np.repeat(bounds[:-1], counts)
    size = np.repeat(np.minimum(n, width), counts)
    for k in range(width):
        inside = size > k
        word = words[np.minimum(at + k, max(len(words) - 1, 0))] if len(words) else words
        out = np.where(inside, mix(out * U64(_BASE) + word + U64(1)), out)
    return out, begin


def ngram_counts(docs: DataFrame, bits: int, widths: tuple[int, ...] = (1,), distinct: bool = False) -> np.ndarray:
    """How often word n-grams of ``docs.text`` fall in each of 2**bits hash buckets.

    All texts are counted.  Tasks count into arrays of that fixed size, which Spark adds up, so
    what reaches the driver doesn't depend on the corpus.  ``distinct`` counts an n-gram once per text.
    """
    size, chunk = 1 << bits, 1 << min(bits, 12)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for _, _, data, offsets in pieces(batch.column(0)):
                words, bounds = word_hashes(data, offsets)
                for width in widths:
                    found, begin = (words, bounds) if width == 1 else shingle_hashes(words, bounds, width)
                    if distinct:
                        found = np.concatenate([np.zeros(0, U64), *(np.unique(found[a:b]) for a, b in zip(begin, begin[1:]))])
                    counts += np.bincount((found & U64(size - 1)).astype(np.int64), minlength=size)
        if counts.any():
            rows = counts.reshape(-1, chunk)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int32()), pa.array([x.tobytes() for x in rows])], ["part", "n"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.int64) for x in rows["n"])
        return pd.DataFrame({"part": rows["part"].iloc[:1], "n": [total.tobytes()]})

    kind = "part int, n binary"
    text = docs.select(F.col("text").cast("string").alias("text"))
    # Two steps, so that no task adds up the arrays of all others.
    parts = text.mapInArrow(count, kind).withColumn("task", F.spark_partition_id() % 32)
    parts = parts.groupBy("part", "task").applyInPandas(lambda rows: add(rows[["part", "n"]]), kind)
    out = np.zeros(size, np.int64)
    for row in parts.groupBy("part").applyInPandas(add, kind).collect():
        out[row["part"] * chunk : (row["part"] + 1) * chunk] = np.frombuffer(row["n"], np.int64)
    return out
