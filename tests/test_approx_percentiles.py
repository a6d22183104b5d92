import numpy as np
import pandas as pd
import pytest

from tabulon.plans import people


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sketch_percentiles_are_real_values_within_rank_error(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    got = sorted(people.amount_percentiles_approx(spark, root).collect(), key=lambda r: r["p"])
    amounts = pd.read_parquet(f"{root}/people.parquet")["amount"].dropna().to_numpy()
    values = np.sort(amounts)
    n = len(values)
    assert [r["percentile"] for r in got] == ["1%", "5%", "10%", "25%", "50%", "75%", "90%", "95%", "99%"]
    for r in got:
        v = r["value"]
        assert v in set(values.tolist())
        lo = np.searchsorted(values, v, side="left")
        hi = np.searchsorted(values, v, side="right")
        target = r["p"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
    assert [r["value"] for r in got] == sorted(r["value"] for r in got)
