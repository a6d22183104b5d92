"""Repeated passages against a plain search of all windows."""

import random

import pytest

from tabulon.llm import passages
from tabulon.llm.passages import WINDOW, drop_repeated_passages


def plain(rows):
    """(doc_id, number of words, number removed, words left) of (doc_id, text)."""
    first = {}
    texts = [(key, (text or "").encode().split()) for key, text in rows]
    for key, words in texts:
        for i in range(len(words) - WINDOW + 1):
            window = tuple(words[i : i + WINDOW])
            if key is not None:
                first[window] = min(first.get(window, key), key)
    out = []
    for key, words in texts:
        gone = set()
        for i in range(len(words) - WINDOW + 1):
            if key is not None and first[tuple(words[i : i + WINDOW])] < key:
                gone.update(range(i, i + WINDOW))
        out.append((key, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(out, key=str)


def found(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    out = drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "text").collect()
    return sorted((tuple(x) for x in out), key=str)


def made_up(seed):
    """Invented texts that share passages, some of one word over and over."""
    draw = random.Random(seed)
    stock = [[draw.choice("abcdefgh") * draw.randint(1, 3) for _ in range(draw.randint(5, 60))] for _ in range(12)]
    rows = []
    for key in range(120):
        words = [w for _ in range(draw.randint(0, 5)) for w in draw.choice(stock)[draw.randint(0, 5) :]]
        words += ["a"] * draw.choice([0, 0, 14, 30])
        rows.append((key * 3, draw.choice([" ", "\n", " \t "]).join(words)))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_removes_what_a_plain_search_removes(spark, seed):
    rows = made_up(seed)
    odd = [(7, None), (8, ""), (9, " \x0b"), (None, rows[5][1]), rows[9], rows[9], (rows[11][0], rows[12][1]), (1000, "Ä b " * 20), (1001, "Ä b " * 20)]
    assert found(spark, rows + odd) == plain(rows + odd)


def test_long_texts_come_in_parts(spark, monkeypatch):
    draw = random.Random(3)
    words = [f"w{draw.randint(0, 10**6)}" for _ in range(3000)]
    text = b" ".join(w.encode() for w in words)
    whole = passages._checksums(text)
    monkeypatch.setattr(passages, "PIECE_BYTES", 500)
    monkeypatch.setattr(passages.cuts, "__defaults__", (500,))
    monkeypatch.setattr(passages, "pieces", lambda column: [(0, 1, passages.np.frombuffer(text, "u1"), passages.np.array([0, len(text)]))])
    assert (passages._checksums(text) == whole).all()
    spans = [{"place": a, "length": n, "check": int(whole[a + n] - whole[a])} for a, n in [(40, 400), (44, 3), (2000, 988)]]
    kept = words[:40] + words[452:2000]
    assert passages.without(text, spans) == (" ".join(kept).encode(), 3000, 3000 - len(kept))
    spans[0]["check"] += 1  # another text at the source: only the second span is removed there
    assert passages.without(text, spans[:2])[2] == 15


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, n_removed string")
    assert drop_repeated_passages(docs).collect() == []
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(1, text, "x", 5), (2, text, "y", 6)], "doc_id long, text string, n_words string, row int")
    out = drop_repeated_passages(docs).orderBy("doc_id").collect()
    assert [(x.n_words, x.n_removed, x.row, x.text) for x in out] == [(20, 0, 5, text), (20, 20, 6, "")]
