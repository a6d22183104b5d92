"""Choose documents that read like good text, by importance resampling.

Two generative models count hashed words: one the whole corpus, one the
documents labelled good and not toxic.  A document's weight is the log of the ratio of its
likelihoods under the two.  Documents are drawn without replacement in proportion to the
ratio: each weight gets Gumbel noise, and the k highest are kept.  As sums over more words spread
wider, weights are compared after division by the square root of the number of words.  Labelled documents that
the model has not seen fix k: as many as outweigh nearly all good ones among them.

The corpus model counts every document; the model of good text is fitted on at most
``labelled`` rows.  Every text is weighed whole.  Null texts and texts without words weigh 0.
Without usable labels every document is kept.  Ties at the last place are all kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.words import U64, ngram_counts, pieces, shingle_hashes, word_hashes
from tabulon.session import fresh_path, ship_package
from tabulon.sources.tables import table_path

BITS = 18
#: Word pairs are so rare each that their noise hides what single words tell.
WIDTHS = (1,)
#: Labelled rows to fit and to hold out, together.
LABELLED = 20_000
#: Share of held-out good documents that must pass.
KEEP_GOOD = 0.99
#: Occurrences that both models assume of every bucket.
PRIOR = 3.0
#: Scale of the Gumbel noise; 1 draws in proportion to the ratio, less comes nearer to the plain highest k.
TEMPERATURE = 0.25


def weigh(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``docs`` with ``log_weight``, the sum of the log ratios of its words, and ``__spread``, the root of their number."""
    model = docs.sparkSession.sparkContext.broadcast(ratios.astype(np.float32))
    docs = docs.drop("log_weight", "__spread")
    at = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask = U64(len(model.value) - 1)
        for batch in batches:
            for first, last, data, offsets in pieces(batch.column(at).cast(pa.string())):
                words, bounds = word_hashes(data, offsets)
                total = np.zeros(last - first)
                for width in WIDTHS:
                    found, begin = (words, bounds) if width == 1 else shingle_hashes(words, bounds, width)
                    sums = np.concatenate([[0.0], np.cumsum(model.value[(found & mask).astype(np.int64)], dtype=np.float64)])
                    total += sums[begin[1:]] - sums[begin[:-1]]
                rows = batch.slice(first, last - first)
                spread = np.sqrt(np.maximum(np.diff(bounds), 1))
                # Rounded, so that a text weighs the same wherever it stands.
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.round(total, 6)), pa.array(spread)], [*rows.schema.names, "log_weight", "__spread"])

    return docs.mapInArrow(score, docs.withColumns({"log_weight": F.lit(0.0), "__spread": F.lit(0.0)}).schema)


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The k-th largest value, by counting values between ever closer bounds."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0
    while low < high:
        step = (high - low) / 1024
        inside = rows.where(F.col(column).between(low, high))
        part = F.least(F.floor((F.col(column) - low) / step), F.lit(1023))
        for row in sorted(inside.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.min(column), F.max(column)).collect(), reverse=True):
            if above + row[1] >= k:
                low, high = row[2], row[3]
                break
            above += row[1]
    return low


def noisy(seed: int) -> Column:
    """The weight with Gumbel noise that depends on the row alone, for texts of any length."""
    u = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "log_weight"), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    return (F.col("log_weight") - F.lit(TEMPERATURE) * F.log(-F.log(u))) / F.col("__spread")


def choose(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED, seed: int = 11) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``log_weight``, ``score`` (with noise) and ``kept``.

    ``labels`` holds (doc_id, quality, toxic), good text being 1 and 0.  Columns of ``docs``
    with the new names are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("log_weight", "score", "kept")
    drawn = F.xxhash64(F.lit(seed), "doc_id")
    sample = labels.where("doc_id is not null and quality is not null and toxic is not null")
    sample = sample.groupBy("doc_id").agg(F.min((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    sample = sample.orderBy(drawn, "doc_id").limit(labelled).withColumn("held_out", F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0)
    good = docs.select("doc_id", "text").join(F.broadcast(sample.where("good")), "doc_id")  # at most ``labelled`` rows
    seen = ngram_counts(good.where("not held_out"), BITS, WIDTHS)
    corpus = ngram_counts(docs, BITS, WIDTHS)
    if not seen.any():
        return docs.withColumns({"log_weight": F.lit(0.0), "score": F.lit(0.0), "kept": F.lit(True)})
    expected = corpus * (seen.sum() / corpus.sum())
    ratios = np.log((seen + PRIOR) / (expected + PRIOR))

    plain = F.col("log_weight") / F.col("__spread")
    cut = weigh(good.where("held_out").select("text"), ratios).agg(F.percentile(plain, F.lit(1 - KEEP_GOOD))).first()[0]
    path = fresh_path(docs.sparkSession, "document-weights")
    weigh(docs.select("doc_id", "text"), ratios).select(noisy(seed).alias("score"), plain.alias("plain")).write.parquet(path)
    weights = docs.sparkSession.read.parquet(path)
    k = weights.where(F.col("plain") >= F.lit(min(cut or 0.0, 0.0))).count()
    least = kth_largest(weights, "score", k) if k else float("inf")
    return weigh(docs, ratios).withColumn("score", noisy(seed)).withColumn("kept", F.col("score") >= least).drop("__spread")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The weight of every document, and whether it is kept."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return choose(docs, spark.read.parquet(table_path(root, "labels"))).drop("text")
