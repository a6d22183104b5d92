"""Pack documents of similar length into batches of a token budget.

A global histogram of lengths is cut into buckets by dynamic programming, so that padding
every document to its bucket's longest wastes as few tokens as possible.  Batches are
filled inside each bucket.

Lengths up to ``EXACT`` tokens have a histogram bin each; longer ones share bins at most
1/512 of their length wide, so the histogram stays small for any corpus.  A document longer
than the budget is a batch of its own.  Null and empty texts have one token, the end mark;
no row is left out, and rows with equal ids are separate documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.sources.tables import table_path

EXACT = 1024
BUCKETS = 16
TOKEN_BUDGET = 65_536
#: Full batches that one task fills before the next begins afresh.
BATCHES_PER_CELL = 64


def byte_tokens(text: str = "text") -> Column:
    """Tokens of a byte-level model: the text's UTF-8 bytes and an end mark."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Longest length of each bucket, least padding first; ``lengths`` ascend."""
    n = len(lengths)
    if not n:
        return []
    before = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    longest = np.asarray(lengths, float)
    cost = longest * before[1:]  # of the first k + 1 lengths in one bucket
    cuts = []
    for _ in range(min(buckets, n) - 1):
        new, cut = cost.copy(), np.full(n, -1)
        for k in range(1, n):
            options = cost[:k] + longest[k] * (before[k + 1] - before[1 : k + 1])
            best = int(options.argmin())
            if options[best] < new[k]:
                new[k], cut[k] = options[best], best
        cost = new
        cuts.append(cut)
    bounds, k = [], n - 1
    for cut in reversed(cuts):
        if k < 0:
            break
        if cut[k] >= 0:
            bounds.append(k)
            k = int(cut[k])
    return [int(lengths[k]) for k in [*bounds, k][::-1]]


def pack(docs: DataFrame, length: Column | None = None, buckets: int = BUCKETS, budget: int = TOKEN_BUDGET) -> DataFrame:
    """``docs`` with ``n_tokens``, ``bucket``, ``padded_to`` (its bucket's length) and ``batch``.

    A batch holds at most ``budget`` tokens after padding, or one document.  ``batch`` is
    unique over all buckets.  Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("n_tokens", "bucket", "padded_to", "batch").withColumn("n_tokens", byte_tokens() if length is None else length)
    bits = F.greatest(F.floor(F.log2(F.col("n_tokens").cast("double"))) - 9, F.lit(0)).cast("int")
    bin_of = F.when(F.col("n_tokens") <= EXACT, F.col("n_tokens")).otherwise(
        F.call_function("shiftleft", F.call_function("shiftright", F.col("n_tokens"), bits), bits)
    )
    bins = docs.groupBy(bin_of.alias("bin")).agg(F.max("n_tokens").alias("longest"), F.count("*").alias("n")).orderBy("bin").toPandas()
    bounds = best_boundaries(bins["longest"].to_numpy(), bins["n"].to_numpy(), buckets)
    edges = [0, *bounds]
    counts = [int(bins["n"][(bins["longest"] > a) & (bins["longest"] <= b)].sum()) for a, b in zip(edges, bounds)]
    fits = [max(1, budget // b) for b in bounds]
    cells = [max(1, -(-n // (fit * BATCHES_PER_CELL))) for n, fit in zip(counts, fits)]

    def of_bucket(values: list[int]) -> Column:
        return F.element_at(F.array(*[F.lit(v).cast("long") for v in values or [1]]), F.col("bucket") + 1)

    above = [(F.col("n_tokens") > b).cast("int") for b in bounds[:-1]]
    out = docs.withColumn("bucket", sum(above, F.lit(0))).withColumn("padded_to", of_bucket(bounds))
    out = out.withColumn("__cell", F.pmod(F.xxhash64("doc_id", "n_tokens"), of_bucket(cells)))
    row = F.row_number().over(Window.partitionBy("bucket", "__cell").orderBy("doc_id", "n_tokens"))
    number = F.floor((row - 1) / of_bucket(fits)).cast("string")
    return out.withColumn("batch", F.concat_ws("-", "bucket", "__cell", number)).drop("__cell")


def document_batches(spark: SparkSession, root: str) -> DataFrame:
    """The batch of every document, under a budget of 65,536 byte tokens."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return pack(docs.select("doc_id", byte_tokens().alias("length")), F.col("length")).drop("length")
