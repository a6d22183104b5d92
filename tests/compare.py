"""Order-insensitive comparison of a Spark result with rows from an SQL definition."""

import math


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b)) or (math.isnan(a) and math.isnan(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got_df, con, sql):
    got = [tuple(r) for r in got_df.collect()]
    exp = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert got_df.columns == cols
    assert_equal_rows(got, exp)


def assert_equal_rows(got, exp):
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=repr)
    e = sorted((tuple(_norm(v) for v in r) for r in exp), key=repr)
    assert len(g) == len(e)
    for x, y in zip(g, e):
        assert _close(x, y), (x, y)
