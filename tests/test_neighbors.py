import numpy as np

from tabulon.operators.neighbors import hilbert, knn_join, search_tree, visits


def _brute(q, r, k, exclude_self):
    out = {}
    for qi, qv in q:
        cands = sorted(
            (round(float(np.linalg.norm(np.array(qv) - np.array(rv))), 10), ri)
            for ri, rv in r
            if not (exclude_self and ri == qi)
        )
        out[qi] = [ri for _, ri in cands[:k]]
    return out


def _run(spark, q, r, k, exclude_self, approximate=False):
    qdf = spark.createDataFrame(q, "qid long, vec array<double>")
    rdf = spark.createDataFrame(r, "rid long, vec array<double>")
    got = knn_join(qdf, rdf, k=k, exclude_self=exclude_self, approximate=approximate).collect()
    res = {}
    for row in sorted(got, key=lambda x: (x["qid"], x["rank"])):
        res.setdefault(row["qid"], []).append(row["rid"])
    return res, got


def test_exact_join_matches_brute_force_with_duplicates_and_outliers(spark):
    # Made-up points: a dense cluster, exact duplicates and far outliers.
    rng = np.random.default_rng(11)
    pts = [list(map(float, rng.normal(size=3))) for _ in range(150)]
    pts += [[0.5, 0.5, 0.5]] * 12 + [[40.0, -40.0, 3.0], [-35.0, 20.0, 0.0]]
    rows = [(i, p) for i, p in enumerate(pts)]
    got, _ = _run(spark, rows, rows, 5, True)
    assert got == _brute(rows, rows, 5, True)


def test_separate_query_and_reference_sets(spark):
    rng = np.random.default_rng(2)
    q = [(i, list(map(float, rng.uniform(size=2)))) for i in range(40)]
    r = [(100 + i, list(map(float, rng.uniform(size=2)))) for i in range(7)]
    got, _ = _run(spark, q, r, 5, False)
    assert got == _brute(q, r, 5, False)


def test_approximate_pairs_are_real_with_true_distances(spark):
    rng = np.random.default_rng(4)
    rows = [(i, list(map(float, rng.normal(size=4)))) for i in range(300)]
    got, raw = _run(spark, rows, rows, 5, True, approximate=True)
    vec = dict(rows)
    for row in raw:
        assert row["qid"] != row["rid"]
        assert abs(row["distance"] - np.linalg.norm(np.array(vec[row["qid"]]) - np.array(vec[row["rid"]]))) < 1e-9
    exact = _brute(rows, rows, 5, True)
    found = sum(len(set(got.get(q, [])) & set(v)) for q, v in exact.items())
    assert found >= 0.9 * sum(len(v) for v in exact.values())


def test_a_far_outlier_changes_neither_answers_nor_work(spark):
    # Made-up points: two clusters of very different density, then the same with one point far away.
    rng = np.random.default_rng(9)
    rows = [(i, list(map(float, p))) for i, p in enumerate(np.vstack([rng.normal(size=(250, 2)), 50 + rng.normal(size=(250, 2)) / 100]))]
    average = []
    for points in (rows, [*rows, (5000, [1e9, -1e9])]):
        got, _ = _run(spark, points, points, 5, True)
        assert got == _brute(points, points, 5, True)
        table = spark.createDataFrame([(p, [i]) for i, p in points], "vec array<double>, rids array<long>")
        tree = search_tree(table, leaf=8)
        assert max(len(r["points"]) for r in tree.leaves.collect()) < 16
        average.append(visits(table, tree, 6).count() / len(points))
    assert average[0] < 8 and average[1] < average[0] + 1


def test_neighbouring_places_on_the_curve_are_neighbouring_cells():
    for d, bits in [(2, 4), (3, 3), (4, 2)]:
        cells = np.stack(np.meshgrid(*[range(1 << bits)] * d, indexing="ij"), axis=-1).reshape(-1, d)
        key = hilbert(cells, bits)
        assert sorted(key) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(key)], axis=0)).sum(axis=1) == 1).all()


def test_equal_positions_and_many_neighbours(spark):
    rows = [(i, [float(i % 3)]) for i in range(90)]
    got, _ = _run(spark, rows, rows, 40, True)
    assert got == _brute(rows, rows, 40, True)
