"""Held-out quality of the smaller models, on enough rows to judge it, and jobs made of two others."""

import pytest

from tabulon.plans import neighbors, signals
from tests.compare import assert_equal_rows


@pytest.fixture(scope="module")
def large(data_root):
    return f"{data_root}/sf0.1"


def test_nearest_specimens_tell_the_species(spark, large):
    got = {r["class"]: r for r in neighbors.specimens_knn_classify(spark, large).collect()}
    species = [r for name, r in got.items() if name not in ("accuracy", "macro avg", "weighted avg")]
    total = sum(r.support for r in species)
    assert total >= 700 and got["accuracy"].f1 >= 0.85
    assert got["weighted avg"].recall == pytest.approx(sum(r.recall * r.support for r in species) / total)
    assert got["macro avg"].precision == pytest.approx(sum(r.precision for r in species) / len(species))


def test_spectrum_of_smoothed_series(spark, data_root):
    root = f"{data_root}/sf0.001"
    apart = signals.spectrum_of(signals.signal_smooth(spark, root), "x_smooth", "y_smooth").collect()
    assert apart
    assert_equal_rows(signals.signal_smooth_spectrum(spark, root).collect(), apart)
