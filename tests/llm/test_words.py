import re

import numpy as np
import pyarrow as pa

from tabulon.llm.words import ngram_counts, pieces, shingle_hashes, word_hashes

TEXTS = ["", None, " a b\tc ", "A b C d e f", "\x0b", "é x é", "a b c d e f", "x" * 50, "b", "a", "f e d c b a"]


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []


def test_hashes_are_equal_where_shingles_are():
    for limit in (1, 20, 10_000):
        for width in (1, 2, 5):
            got = []
            for _, _, data, offsets in pieces(pa.array(["skipped", *TEXTS]).slice(1), limit):
                found, begin = shingle_hashes(*word_hashes(data, offsets), width)
                got += [found[a:b].tolist() for a, b in zip(begin, begin[1:])]
            expected = [shingles(t, width) for t in TEXTS]
            assert [len(x) for x in got] == [len(x) for x in expected]
            pairs = {(h, s) for x, y in zip(got, expected) for h, s in zip(x, y)}
            assert len(pairs) == len({h for h, _ in pairs}) == len({s for _, s in pairs})


def test_all_texts_are_counted(spark):
    docs = spark.createDataFrame([(t,) for t in TEXTS * 30], "text string").repartition(7)
    counts = ngram_counts(docs, 16, (1, 5))
    assert counts.sum() == 30 * sum(len(shingles(t, w)) for t in TEXTS for w in (1, 5))
    assert ngram_counts(docs, 16, (1,), distinct=True).sum() == 30 * sum(len(set(shingles(t, 1))) for t in TEXTS)
    assert not np.any(ngram_counts(docs.limit(0), 8))
