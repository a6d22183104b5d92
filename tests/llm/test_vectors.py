import numpy as np
from pyspark.sql import functions as F

from tabulon.llm.vectors import top_products


def brute_force(rows, k):
    out = []
    for i, (a, v) in enumerate(rows):
        if v is None or None in v or a is None or a % 3:
            continue
        scores = [
            (-sum(x * y for x, y in zip(v, w)), b)
            for j, (b, w) in enumerate(rows)
            if j != i and b is not None and w is not None and None not in w
        ]
        out += [(a, r + 1, b, -s) for r, (s, b) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def search(spark, rows, k, shard_rows):
    got = top_products(spark.createDataFrame(rows, "id long, vector array<long>").repartition(3), F.col("id") % 3 == 0, k, shard_rows)
    return sorted(map(tuple, got.collect()))


def test_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(int(k), [int(x) for x in rng.integers(-9, 9, 5)]) for k in range(900)]
    rows += [(2000 + k, [4, 4, 4, 4, 4]) for k in range(700)]  # one very common vector
    rows += [(3, rows[3][1]), (3, [1, 2, 3, 4, 5]), (6, None), (9, [1, None]), (None, [1]), (12, []), (15, [100, 1])]
    assert search(spark, rows, 4, 300) == brute_force(rows, 4)


def test_few_rows_and_large_numbers(spark):
    rows = [(0, [1 << 30, 5]), (3, [1 << 29, 7])]
    assert search(spark, rows, 5, 100) == brute_force(rows, 5)
    assert search(spark, rows[:1], 5, 100) == []
    assert top_products(spark.createDataFrame([], "id long, vector array<long>"), F.lit(True)).count() == 0
