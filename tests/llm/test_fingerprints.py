import hashlib
from collections import Counter

import numpy as np
import pytest

from tabulon.llm import fingerprints
from tabulon.llm.fingerprints import edited_fingerprints


def jaccard(a, b):
    a, b = Counter(a.split()), Counter(b.split())
    return sum((a & b).values()) / max(1, sum((a | b).values()))


@pytest.mark.parametrize("ranges", [1, 7])
def test_edited_texts_and_likeness(spark, ranges):
    rng = np.random.default_rng(8)
    texts = [" ".join(f"w{x % 150}" for x in rng.zipf(1.3, int(rng.integers(50, 400)))) for _ in range(300)]
    rows = [(3 * k, t) for k, t in enumerate(texts)] + [(4, None), (5, "é"), (7, texts[0]), (7, texts[0]), (8, " \n "), (None, "first of all")]
    got = edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), ranges, 1024).collect()
    rows = sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    errors, by_text, found = [], {}, {}
    for r in got:
        found.setdefault(r.doc_id, []).append(r)
    assert len(got) == len(rows)
    for k, (i, text) in enumerate(rows):
        after = rows[(k + 1) % len(rows)][1]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        sha = hashlib.sha256(edited.encode()).hexdigest()
        r = next(x for x in found[i] if x.edited_sha256 == sha and x.n_chars == len(text))
        assert by_text.setdefault(text, r.fingerprint) == r.fingerprint
        assert by_text.setdefault(edited, r.edited_fingerprint) == r.edited_fingerprint
        if len(text.split()) > 40:
            errors += [r.near_edited - jaccard(text, edited), r.near_next - jaccard(text, after) if len(after) > 9 else 0]
    # Texts share their common words and so their samples: errors don't average out, and 0.016 is one standard error.
    assert abs(np.mean(errors)) < 0.04 and np.std(errors) < 0.03


def test_no_rows_and_one_row(spark):
    assert edited_fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    (row,) = edited_fingerprints(spark.createDataFrame([(1, "a b")], "doc_id long, text string")).collect()
    assert row.near_next == 1 and row.edited_sha256 == hashlib.sha256(b"a a").hexdigest()


def test_likeness_comes_in_fine_steps(spark):
    (row,) = edited_fingerprints(spark.createDataFrame([(1, "a b c")], "doc_id long, text string")).collect()
    assert len(row.fingerprint) >= 64 * 8


def test_terms_out_of_reach_change_no_fingerprint(spark, monkeypatch):
    rng = np.random.default_rng(9)
    texts = [" ".join(f"w{x % 400}" for x in rng.zipf(1.4, int(n))) for n in rng.integers(1, 900, 60)]
    rows = [(k, a, b) for k, (a, b) in enumerate(zip(texts, texts[1:] + [""]))]
    pairs = spark.createDataFrame(rows, "id long, a string, b string")
    quick = {r.id: r for r in fingerprints.samples(pairs, ["id"], ["a", "b"]).collect()}
    monkeypatch.setattr(fingerprints, "REACH", 1e12)
    assert quick == {r.id: r for r in fingerprints.samples(pairs, ["id"], ["a", "b"]).collect()}
    assert all(quick[k].b == quick[k + 1].a for k in range(len(rows) - 1))
    assert len(set(map(str, quick.values()))) == len(rows) and set(quick[len(rows) - 1].b) == {None}
