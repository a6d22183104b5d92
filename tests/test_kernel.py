import numpy as np
import pandas as pd

from tabulon.operators import kernel


def test_rows_are_mapped_in_small_parts():
    rng = np.random.default_rng(3)
    mapping = kernel.NystroemMap(rng.random((20, 4)), 0.5)
    x = rng.random((2 * kernel.ROWS + 7, 4))
    rows = pd.DataFrame({"id": range(len(x)), "x": list(x)})
    parts = list(kernel.mapped_parts(iter([rows, rows[:0], rows[:3]]), mapping, "x", ["id"]))
    assert [len(p) for p in parts] == [kernel.ROWS, kernel.ROWS, 7, 3]
    assert list(pd.concat(parts)["id"]) == [*range(len(x)), 0, 1, 2]
    np.testing.assert_allclose(np.stack(pd.concat(parts)["phi"]), mapping.features(np.concatenate([x, x[:3]])))
