import pytest

from tabulon.plans import neighbors


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approximate_join_recall_and_true_distances(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    exact = {(r[0], r[2]): r[3] for r in neighbors.specimens_knn_join(spark, root).collect()}
    approx = neighbors.specimens_knn_approx(spark, root).collect()
    for r in approx:
        assert r["specimen_id"] != r["neighbor_id"] and 1 <= r["rank"] <= 5
    pairs = {(r["specimen_id"], r["neighbor_id"]) for r in approx}
    assert len(pairs & set(exact)) >= 0.9 * len(exact)
    for r in approx:
        key = (r["specimen_id"], r["neighbor_id"])
        if key in exact:
            assert r["distance"] == pytest.approx(exact[key], abs=1e-12)
