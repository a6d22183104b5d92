"""Token-id files: one compressed frame for each document, with a seek table at the end.

A file is a run of independent Zstandard frames, each holding the token ids of one
document as little-endian unsigned 32-bit integers.  Two skippable frames follow: the
document ids, and a seek table in Zstandard's seekable format (compressed size, plain
size and checksum of each frame).  Any Zstandard tool can decompress the file, and a
reader that wants a few documents reads the tail and only their frames.

Null texts count as empty; every document gets the end id, so none is left out.  Rows
that share a document id are kept, in a fixed order.  A null document id is kept as null.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.session import fresh_path, ship_package
from tabulon.sources.tables import table_path

#: Magic numbers of the seekable format, and of the skippable frame with document ids.
SEEK_TABLE_MAGIC, SEEK_FOOTER_MAGIC, IDS_MAGIC = 0x184D2A5E, 0x8F92EAB1, 0x184D2A50
CHECKSUM_FLAG = 0x80
#: Stands for a null document id inside a file.
NULL_ID = -(1 << 63)
#: Bytes of token ids after which a task begins another file.
FILE_BYTES = 256 << 20
#: Characters of word pieces whose ids a Python worker remembers.
MEMORY_CHARS = 12_000_000

MARKS = (",", ".")

MANIFEST = "part int, number int, file string, documents long, tokens long"
TOKENS = "doc_id long, start long, ids binary"


class Encoder:
    """Encodes texts with a byte-level tokenizer, remembering the ids of word pieces.

    The tokenizer splits a text before every space that has no other white space beside
    it, so the pieces between such spaces can be encoded apart.  Texts with longer runs
    of white space are encoded whole.
    """

    def __init__(self, definition: str):
        import re

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.runs = re.compile(r"\s \s?| \s")
        self.known: dict[str, bytes] = {}
        self.chars = 0
        self.marks = {x: self.whole(x) for x in MARKS}

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces apart from each other, in one call."""
        if not pieces:
            return
        found = self.tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        ends = np.searchsorted(np.array(found.word_ids), np.arange(len(pieces)), side="right") * 4
        begin = 0
        for piece, end in zip(pieces, ends.tolist()):
            self.known[piece] = ids[begin:end]
            begin = end
        self.chars += sum(map(len, pieces))

    def encode(self, text: str) -> bytes:
        if self.runs.search(text):
            return self.whole(text)
        if self.chars > MEMORY_CHARS:  # forget the half learnt first
            self.known = dict(islice(self.known.items(), len(self.known) // 2, None))
            self.chars = sum(map(len, self.known))
        parts = text.replace(" ", "\0 ").split("\0") if "\0" not in text else [text]
        new = [x for x in dict.fromkeys(parts) if x not in self.known]
        if new:  # a comma or full stop after a letter has an id of its own
            ended = {x: x[:-1] for x in new if x[-1:] in MARKS and x[-2:-1].isalpha()}
            words = dict.fromkeys(ended.get(x, x) for x in new)
            self.learn([x for x in words if x not in self.known])
            self.known.update((x, self.known[word] + self.marks[x[-1]]) for x, word in ended.items())
        return b"".join(map(self.known.__getitem__, parts))


@cache
def encoder(definition: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs in turn."""
    return Encoder(definition)


def _skippable(magic: int, payload: bytes) -> bytes:
    return struct.pack("<II", magic, len(payload)) + payload


class TokenFile:
    """Writes one token-id file."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        self.out = store.open_output_stream(name, compression=None)
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.entries, self.doc_ids, self.size = [], [], 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.compressor.compress(ids)
        self.out.write(frame)
        self.entries.append(struct.pack("<III", len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self.doc_ids.append(NULL_ID if doc_id is None else doc_id)
        self.size += len(ids)

    def close(self) -> None:
        self.out.write(_skippable(IDS_MAGIC, np.array(self.doc_ids, "<i8").tobytes()))
        footer = struct.pack("<IBI", len(self.entries), CHECKSUM_FLAG, SEEK_FOOTER_MAGIC)
        self.out.write(_skippable(SEEK_TABLE_MAGIC, b"".join(self.entries) + footer))
        self.out.close()


def read_frames(path: str, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """(document id, ids before it in the file, ids) of each document, or of those wanted only."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as file:
        size = file.size()
        count, flags, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEK_FOOTER_MAGIC or flags != CHECKSUM_FLAG:
            raise ValueError(f"{path} has no seek table")
        table_at = size - 9 - 12 * count
        table = np.frombuffer(file.read_at(12 * count, table_at), "<u4").reshape(-1, 3)
        doc_ids = np.frombuffer(file.read_at(8 * count, table_at - 8 - 8 * count), "<i8")
        at = np.concatenate([[0], np.cumsum(table[:, 0], dtype=np.int64)])
        before = np.concatenate([[0], np.cumsum(table[:, 1], dtype=np.int64)]) // 4
        plain = zstandard.ZstdDecompressor()
        for k, doc_id in enumerate(doc_ids.tolist()):
            if wanted is not None and doc_id not in wanted:
                continue
            ids = plain.decompress(file.read_at(int(table[k, 0]), int(at[k])), max_output_size=max(1, int(table[k, 1])))
            if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != table[k, 2]:
                raise ValueError(f"{path}: frame {k} is damaged")
            yield None if doc_id == NULL_ID else doc_id, int(before[k]), ids


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Encode ``docs`` (doc_id, text) in ascending order of id into files below ``folder``.

    Returns the manifest, one row per file, which is stored beside the files.  A task
    that runs twice writes files of other names; the manifest lists one run of each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    store, name = fs.FileSystem.from_uri(folder)
    store.create_dir(name, recursive=True)
    end = struct.pack("<I", end_id)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        ids_of, part, done, out = encoder(definition.value), TaskContext.get().partitionId(), [], None

        def finish() -> None:
            out.close()
            done.append((part, len(done), path, len(out.entries), out.size // 4))

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                if out is None:
                    path = f"{folder}/{part:06d}-{len(done):04d}-{uuid.uuid4().hex[:12]}.zst"
                    out = TokenFile(path)
                out.add(doc_id.as_py(), ids_of.encode(text.as_py() or "") + end)
                if out.size >= FILE_BYTES:
                    finish()
                    out = None
        if out is not None:
            finish()
        if done:
            columns = [pa.array(x) for x in zip(*done)]
            columns[0], columns[1] = columns[0].cast(pa.int32()), columns[1].cast(pa.int32())
            yield pa.RecordBatch.from_arrays(columns, ["part", "number", "file", "documents", "tokens"])

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    tie = F.xxhash64("text")
    ordered = keyed.repartitionByRange(partitions, "doc_id", tie).sortWithinPartitions("doc_id", tie, "text")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, wanted: Iterable[int] | None = None) -> DataFrame:
    """(doc_id, start, ids) of every document, or of the wanted ids only.

    ``start`` is the number of ids of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    wanted = None if wanted is None else set(wanted)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rows, held = [], 0
                for doc_id, before, ids in read_frames(row["file"], wanted):
                    rows.append((doc_id, row["start"] + before, ids))
                    held += len(ids)
                    if held > 8 << 20:
                        yield _token_rows(rows)
                        rows, held = [], 0
                if rows:
                    yield _token_rows(rows)

    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"))
    return files.repartition(max(1, manifest.count())).mapInArrow(read, TOKENS)


def _token_rows(rows: list[tuple[int | None, int, bytes]]) -> pa.RecordBatch:
    doc_ids, starts, ids = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"]
    )


def document_tokens(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token-id files, then digest what the files hold.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = fresh_path(spark, "tokens")
    write_token_files(spark.read.parquet(table_path(root, "documents")), folder, tokenizer_file)
    return read_token_files(spark, folder).select(
        "doc_id",
        "start",
        F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
