from collections import Counter, defaultdict

import numpy as np
import pytest

from tabulon.llm import mixing


def test_targets_are_capped_and_reshared():
    assert mixing.targets([100, 100, 100], [5, 2, 1]) == [187.5, 75.0, 37.5]
    got = mixing.targets([10, 1000, 1000], [5, 2, 1])
    assert got == pytest.approx([30.0, 1980 * 2 / 3, 1980 / 3])
    assert mixing.targets([], []) == [] and mixing.targets([0, 0], [5, 2]) == [0.0, 0.0]


def test_tree_deals_every_block_once():
    quotas = np.array([40, 0, 7, 300])
    rows = [r for k in range(0, 13, 4) for r in mixing.shard_ranges(quotas, 13, range(k, min(k + 4, 13)), 5)]
    for s, n in enumerate(quotas):
        held = sorted((a, b) for source, _, a, b in rows if source == s)
        assert [i for a, b in held for i in range(a, b)] == list(range(n))
    assert max(Counter({k: sum(b - a for _, x, a, b in rows if x == k) for k in range(13)}).values()) <= 28


@pytest.fixture
def docs(spark):
    rng = np.random.default_rng(3)
    rows = [(k, "w " * int(rng.integers(1, 60)), f"s{k % 4 if k % 3 else 0}", "x") for k in range(1500)]
    rows += [(5000, None, "s1", "x"), (5001, "", "empty", "x"), (None, "some words", None, "x"), (5002, " a  b ", None, None), (1, "w w", "s1", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, target string").repartition(5)


def test_sources_come_near_their_targets(docs):
    drawn = mixing.draw(docs, block_words=500, shard_words=4000)
    rows = drawn.collect()
    assert len(rows) == docs.count()
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        assert r.size == len((r.text or "").split()) and len(r.shards) <= 3
        taken[r.source] += r.size * len(r.shards)
        size[r.source] += r.size
        target[r.source] = r.target
    assert all(r.source_size == size[r.source] for r in rows)
    for s in size:
        assert abs(taken[s] - target[s]) <= 10, s
    words = Counter()
    for r in rows:
        words.update({k: r.size for k in set(r.shards)})
    assert len(words) > 5
    assert sorted(map(str, mixing.draw(docs.repartition(2), block_words=500, shard_words=4000).collect())) == sorted(map(str, rows))


def test_mix_has_the_drawn_copies(docs):
    mixed = mixing.mix_sources(docs, block_words=500)
    assert mixed.columns == ["doc_id", "text", "source"]
    expected = Counter({(r.doc_id, r.text): len(r.shards) for r in mixing.draw(docs, block_words=500).collect() if r.shards})
    assert Counter((r.doc_id, r.text) for r in mixed.collect()) == expected
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_rows_that_differ_late_are_taken_apart(spark):
    rows = spark.createDataFrame([(1, "word " * 40 + end, "s") for end in ("one", "two", "two")], "doc_id long, text string, source string")
    places = [r.place for r in sorted(mixing.draw(rows).collect(), key=lambda r: r.text)]
    assert places[0] != places[1] == places[2]
