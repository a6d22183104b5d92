import os

import numpy as np
import pytest
import zstandard

from tabulon.llm import tokens
from tabulon.session import fresh_path

TEXTS = [
    "two  spaces\n\n  and lines \n", "plain words, it's 12 o'clock", "", None, " \t ", "é ß  漢字 <|endoftext|> x",
    "long " * 30_000, "plain words, it's 12 o'clock", " leading", "trailing ",
]


@pytest.fixture
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded(tokenizer_file, text):
    from tokenizers import Tokenizer

    ids = Tokenizer.from_file(tokenizer_file).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 0], "<u4").tobytes()


def test_round_trip_keeps_every_document(spark, tokenizer_file):
    rows = [(3 * k, t, "x") for k, t in enumerate(TEXTS)] + [(None, "no id", "x"), (3, TEXTS[1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    folder = fresh_path(spark, "tokens")
    manifest = tokens.write_token_files(docs, folder, tokenizer_file)
    got = sorted(tokens.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda x: -1 if x is None else x)
    expected = {i: encoded(tokenizer_file, t) for i, t, _ in rows}
    start = 0
    for r in got:
        assert bytes(r.ids) == expected[r.doc_id]
        assert r.start == start
        start += len(r.ids) // 4
    some = tokens.read_token_files(spark, folder, [6, 15]).collect()
    assert {r.doc_id: bytes(r.ids) for r in some} == {i: expected[i] for i in (6, 15)}
    with open(manifest.orderBy("part", "number").first().file.removeprefix("file://"), "rb") as file:  # any Zstandard reader can read it
        plain = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert plain and b"".join(bytes(r.ids) for r in got).startswith(plain)


def test_no_documents(spark, tokenizer_file):
    folder = fresh_path(spark, "tokens")
    tokens.write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, tokenizer_file)
    assert tokens.read_token_files(spark, folder).count() == 0


def test_damaged_frame_is_reported(tmp_path):
    path = str(tmp_path / "x.zst")
    out = tokens.TokenFile(path)
    out.add(1, b"\x01\0\0\0")
    out.close()
    data = bytearray(open(path, "rb").read())
    data[-9 - 1] ^= 1  # the checksum in the seek table
    open(path, "wb").write(data)
    with pytest.raises(ValueError, match="damaged"):
        list(tokens.read_frames(path))
