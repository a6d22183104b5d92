"""Group spelling variants: rare words that differ by one letter from a far more frequent one.

Letters are hashed to a few symbols, which turns words into reduced words.  Each reduced word
makes its neighbourhood: itself, and all that lacks one symbol or has another one in a place.
A word with one letter more is found from its own side.  Neighbourhoods are joined with the
reduced vocabulary by hash, and the words behind each match are compared letter by letter.

A word's form is its most frequent near word, if that occurs at least 10 times as often.
Following forms to the last one gives its root.  As counts grow tenfold with every step, a few
joins that double the distance reach every root.

Words are runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF) of whole texts, with A-Z in lower case.  Null texts have none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.words import U64, mix
from tabulon.session import fresh_path, ship_package

LEAST_LENGTH = 7
LEAST_COUNT = 2
#: How much more frequent a word's form must be.
RATIO = 10
#: Fewer symbols make smaller neighbourhoods, but more words to compare.
SYMBOLS = 6
_STEP = 0x9E3779B97F4A7C15
#: Symbols whose neighbourhood is made at once.
PART = 1 << 15


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = fresh_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def vocabulary(docs: DataFrame) -> DataFrame:
    """(word, n) of the words that are long and frequent enough to have variants."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select(F.explode(F.regexp_extract_all(lower, F.lit("[a-zÀ-ÿ]+"), F.lit(0))).alias("word"))
    counts = words.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= LEAST_COUNT)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, U64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def neighbourhood(word: str, symbols: int) -> Iterator[np.ndarray]:
    """Hashes of the reduced word, first, and of its neighbours, in parts of bounded size.

    The hash is a polynomial over the symbols, so that an edit changes it by a few terms.
    """
    points = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(U64)
    signs = mix(points) % U64(symbols) + U64(1)
    power = _powers(_STEP, len(signs))
    sums = np.concatenate([np.zeros(1, U64), np.cumsum(signs * power)])
    whole = sums[-1:]
    yield mix(whole)
    shorter = sums[:-1] + (whole - sums[1:]) * U64(pow(_STEP, -1, 1 << 64))
    new = np.append(True, signs[1:] != signs[:-1])  # equal neighbours leave the same word
    yield mix(shorter[new])
    for start in range(0, len(signs), PART):
        here = slice(start, start + PART)
        for turn in range(1, symbols):
            other = (signs[here] - U64(1) + U64(turn)) % U64(symbols) + U64(1)
            yield mix(whole + (other - signs[here]) * power[here])


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """(word, n, near, n_near) of all pairs of ``words`` (word, n) that differ by one letter, both ways round."""
    ship_package(words.sparkSession)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [next(neighbourhood(word, symbols))[0] for word in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.array(keys, U64).view(np.int64))], ["word", "n", "key"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, near, size = [], [], 0
            for word, key in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for part in neighbourhood(word, symbols):
                    keys.append(np.full(len(part), key))
                    near.append(part.view(np.int64))
                    size += len(part)
                    if size > 16 * PART:
                        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(near))], ["key", "near"])
                        keys, near, size = [], [], 0
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(near))], ["key", "near"])

    reduced = _stored(words.select("word", "n").mapInArrow(reduce, "word string, n long, key long"), "reduced-words")
    cells = reduced.groupBy("key").agg(F.min("word").alias("word"))
    around = cells.select("word", "key").mapInArrow(spread, "key long, near long")
    matches = around.join(cells.select(F.col("key").alias("near")), "near")
    others = reduced.select(F.col("word").alias("other"), F.col("n").alias("n_other"), F.col("key").alias("near"))
    pairs = matches.join(reduced, "key").join(others, "near")
    # Longer words find the shorter ones; words of equal length find each other twice.
    longer = F.length("word") > F.length("other")
    pairs = pairs.where(longer | ((F.length("word") == F.length("other")) & (F.col("word") < F.col("other"))))
    pairs = pairs.where(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "n_other").distinct()
    both = F.explode(F.array(F.struct("word", "n", F.col("other").alias("near"), F.col("n_other").alias("n_near")), F.struct(F.col("other").alias("word"), F.col("n_other").alias("n"), F.col("word").alias("near"), F.col("n").alias("n_near"))))
    return pairs.select(both.alias("pair")).select("pair.*")


def variant_groups(docs: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word in ``docs.text`` that is long and frequent enough.

    Words that are equally frequent rank by code points.
    """
    words = _stored(vocabulary(docs), "vocabulary")
    best = F.min(F.struct(-F.col("n_near"), F.col("near").alias("form"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    near = near.withColumn("form_n", -F.col("best.col1")).select("word", "n_near", "form_n", "best.form")
    frequent = F.col("form_n") >= RATIO * F.col("n")
    found = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, F.col("form")).alias("form"), F.when(frequent, F.col("form_n")).alias("form_n"))
    found = _stored(found, "word-forms")
    # A count below 2**63 can grow tenfold 18 times: five doublings reach the root.
    links = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(5):
        on = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = _stored(links.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    rows = found.join(links, "word", "left")
    return rows.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
