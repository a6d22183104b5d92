"""Spelling variants against a comparison of all words."""

import random
from collections import Counter

import re

from tabulon.llm.spelling import variant_groups


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def plain(texts):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(low) for text in texts if text for w in re.findall("[A-Za-zÀ-ÿ]+", text))
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None
    out = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, words[w], len(near[w]), words.get(form[w])))
    return out


def made_up():
    """Invented words with slips, a few of them in chains of ever rarer variants."""
    draw = random.Random(5)
    texts = [None, "", "short ones", "Ähnlich ÄHNLICH ähnlich", "bookkeeper bookkeper " * 3, "x" * 3000 + " " + "x" * 2999 + " " + "x" * 3000 + " " + "x" * 2999]
    for _ in range(60):
        word = "".join(draw.choice("abcdeÀÿ") for _ in range(draw.randint(7, 10)))
        times = draw.choice([2, 30, 400])
        while times > 1:
            texts.append(" ".join([word.upper() if draw.random() < 0.1 and word.isascii() else word] * times))
            at, times = draw.randrange(len(word)), times // draw.choice([3, 12])
            word = draw.choice([word[:at] + word[at + 1 :], word[:at] + "f" + word[at:], word[:at] + "g" + word[at + 1 :]])
    return texts + texts[-3:]


def test_equals_a_comparison_of_all_words(spark):
    texts = made_up()
    docs = spark.createDataFrame([(text, 1) for text in texts], "text string, word int")
    rows = [tuple(x) for x in variant_groups(docs).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == plain(texts)
    assert any(form and root != form for _, form, root, *_ in rows)


def test_no_words(spark):
    assert variant_groups(spark.createDataFrame([], "text string")).collect() == []
