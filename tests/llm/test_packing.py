from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from tabulon.llm.packing import best_boundaries, pack


def padded(lengths, counts, bounds):
    return sum(n * min(b for b in bounds if b >= x) for x, n in zip(lengths, counts))


def test_boundaries_are_optimal():
    rng = np.random.default_rng(1)
    for _ in range(20):
        lengths = np.unique(rng.integers(1, 200, 9))
        counts = rng.integers(1, 50, len(lengths))
        got = best_boundaries(lengths, counts, 3)
        best = min(padded(lengths, counts, [*c, lengths[-1]]) for c in combinations(lengths[:-1], 2))
        assert len(got) <= 3 and padded(lengths, counts, got) == best


def test_every_document_is_in_one_batch_within_budget(spark):
    rng = np.random.default_rng(2)
    rows = [(k, "x" * int(rng.integers(0, 900)), None) for k in range(3000)]
    rows += [(7, None, "b"), (7, None, "b"), (None, "y" * 100_000, None), (4000, "z" * 5000, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, batch string").repartition(4)
    got = pack(docs, buckets=5, budget=4096)
    assert got.count() == len(rows)
    assert got.where("n_tokens > padded_to or n_tokens != octet_length(coalesce(text, '')) + 1").count() == 0
    batches = got.groupBy("batch").agg(F.count("*").alias("n"), F.max("padded_to").alias("m"), F.min("padded_to").alias("l"))
    assert batches.where("m != l or (n > 1 and n * m > 4096)").count() == 0
    assert batches.count() < 600
    assert pack(docs.limit(0)).count() == 0
