import random
import re

import pytest

from tabulon.llm import similar
from tabulon.llm.similar import one_of_each_group, similar_groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                group[find(i)] = find(j)
    ids = {}
    for k, (i, _) in enumerate(rows):
        if i is not None:
            ids[find(k)] = min(i, ids.get(find(k), i))
    return sorted(((i, len(sets[k]), ids.get(find(k))) for k, (i, _) in enumerate(rows)), key=str)


@pytest.fixture
def rows():
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(3000)}"
    passage = [word() for _ in range(12)]  # stands in many documents
    texts = []
    for _ in range(250):
        texts.append([word() for _ in range(rng.randrange(1, 90))] + passage * (rng.random() < 0.4))
    origin = [word() for _ in range(120)]
    for _ in range(150):  # one large group of near copies, of varied distance
        copy = list(origin)
        for _ in range(rng.randrange(0, 9)):
            copy[rng.randrange(len(copy))] = word()
        texts.append(copy)
    for _ in range(150):
        copy = list(rng.choice(texts[:250]))
        copy[rng.randrange(len(copy))] = word()
        texts.append(copy)
    texts += [texts[0]] * 40
    rows = [(3 * k, " ".join(t)) for k, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows + [(5000, None), (5001, ""), (5002, " \n"), (5003, "A b"), (5004, "a  B"), (None, "a b"), (3, "x"), (3, "x"), (None, None)]


def test_groups_equal_brute_force(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = similar_groups(docs).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == brute_force(rows)


def test_one_document_of_each_group_stays(spark, rows):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, row int").repartition(5)
    got = one_of_each_group(docs)
    assert got.columns == docs.columns
    expected = {c for i, n, c in brute_force(rows) if n}
    assert sorted(r.doc_id for r in got.collect() if shingles(r.text)) == sorted(expected)
    assert similar_groups(docs.limit(0)).count() == 0


def test_few_pairs_of_a_large_group_are_compared(spark, monkeypatch):
    rng = random.Random(8)
    origin, compared = [f"w{k}" for k in range(150)], []
    texts = []
    for k in range(400):
        copy = list(origin)
        for _ in range(rng.randrange(1, 5)):
            copy[rng.randrange(150)] = f"own{k}"
        texts.append(copy)
    texts += [[f"x{k}.{i}" for i in range(rng.randrange(12, 30))] + origin[:50] for k in range(400)]  # share a passage only
    links = similar._links
    monkeypatch.setattr(similar, "_links", lambda pairs, sets: compared.append(pairs.count()) or links(pairs, sets))
    rows = [(k, " ".join(text)) for k, text in enumerate(texts)]
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == sorted(brute_force(rows))
    assert sum(compared) < 10 * len(rows)  # all pairs of near copies are 79,800
