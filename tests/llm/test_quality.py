import numpy as np
from pyspark.sql import functions as F

from tabulon.llm.quality import choose, kth_largest


def made_up_text(rng, kind):
    words = [f"w{int(x)}" for x in rng.zipf(1.5, int(rng.integers(30, 200))) % 300]
    if kind == "junk":
        return " ".join(w + "!!" for w in words)
    if kind == "toxic":  # stands for abuse
        words[:: 12] = ["insult"] * len(words[::12])
    return " ".join(words)


def test_held_out_documents_are_told_apart(spark):
    rng = np.random.default_rng(6)
    kinds = ["good"] * 8 + ["junk", "toxic"]
    rows = [(k, made_up_text(rng, kinds[k % 10]), "x") for k in range(3000)] + [(None, None, None), (9000, "", "x"), (9000, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(4)
    labels = [(k, int(kinds[k % 10] != "junk"), int(kinds[k % 10] == "toxic")) for k in range(0, 1500)]
    labels = spark.createDataFrame([*labels, (1, None, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    got = choose(docs, labels).select("doc_id", "kept").collect()
    assert len(got) == len(rows)
    kept = {kind: np.mean([r.kept for r in got if r.doc_id is not None and 1500 <= r.doc_id < 3000 and kinds[r.doc_id % 10] == kind]) for kind in set(kinds)}
    assert kept["good"] > 0.97 and kept["junk"] < 0.03 and kept["toxic"] < 0.1
    assert choose(docs, labels.limit(0)).where("kept").count() == len(rows)
    assert choose(docs.limit(0), labels).count() == 0


def test_short_abuse_is_dropped_beside_long_texts(spark):
    rng = np.random.default_rng(3)
    rows, labels = [], []
    for k in range(1200):
        common = [f"w{int(x)}" for x in rng.zipf(1.4, 20 if k % 6 == 0 else int(rng.integers(20, 1500))) % 500]
        if k % 6 == 0:  # stands for abuse
            common[::5] = [f"insult{int(x)}" for x in rng.integers(0, 4, 4)]
        else:
            common[::9] = [f"topic{k // 6 % 20}-{int(x)}" for x in rng.integers(0, 9, len(common[::9]))]
        rows.append((k, " ".join(common)))
        labels.append((k, 1, int(k % 6 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = choose(docs, spark.createDataFrame(labels[:900], "doc_id long, quality int, toxic int")).where("doc_id >= 900").collect()
    assert np.mean([r.kept for r in got if r.doc_id % 6 == 0]) < 0.1
    assert np.mean([r.kept for r in got if r.doc_id % 6]) > 0.9


def test_kth_largest(spark):
    values = [*np.random.default_rng(1).normal(size=5000).tolist(), *[0.25] * 4000, 1e9, -1e9]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 700, 3000, 7000, len(values)):
        assert kth_largest(rows, "v", k) == sorted(values, reverse=True)[k - 1]
