"""Remove passages that an earlier document already has, found in a graph of word windows.

A window is 13 consecutive words.  Each window is an edge of a De Bruijn graph, from its first
12 words to its last 12.  A word goes if it lies in a window that also occurs in a document
of smaller id.

1. Every window has an anchor, the five of its words with the smallest hash.  Equal windows
   have equal anchors, so only windows whose anchor occurs in several documents become edges.
2. Edges are grouped by hash.  An edge continues the one before it if neither ever occurs
   without the other; joins on that neighbour compact such runs into paths, each with the
   coordinates of its first occurrence.
3. Documents are joined with the paths that start in them.  A span of a document goes if
   its windows have the same checksum as those at the path's source coordinates.

Texts are compressed while they travel between tasks.

Null texts have no words.  Documents without an id keep everything and are no source.  Rows of
one id are judged alone, never against each other.  Repeated rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabulon.llm.words import PIECE_BYTES, U64, mix, pieces, shingle_hashes, word_hashes
from tabulon.session import free_shuffles_early, fresh_path, ship_package
from tabulon.sources.tables import table_path

WINDOW = 13
#: Words of an anchor.
ANCHOR = 5


def cuts(data: np.ndarray | bytes, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Where to cut one text into parts of about ``limit`` bytes, between words."""
    data = np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data
    start = 0
    while start < len(data):
        end = start + limit
        while end < len(data):
            near = data[end : end + 4096]
            blank = np.flatnonzero((near == 32) | ((near >= 9) & (near <= 13)))
            if len(blank):
                end += int(blank[0])
                break
            end += len(near)
        yield start, min(end, len(data))
        start = end


def worded(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, number of the first word, word hashes, bounds) of texts; a long text comes in parts.

    Each part repeats the last 12 words before it, so that every window is in one part.
    """
    for first, last, data, offsets in pieces(column):
        if last - first > 1 or len(data) <= PIECE_BYTES:
            yield np.arange(first, last), np.zeros(last - first, np.int64), *word_hashes(data, offsets, fold=False)
            continue
        done, tail = 0, np.zeros(0, U64)
        for start, end in cuts(data):
            words = word_hashes(data[start:end], np.array([0, end - start]), fold=False)[0]
            words, done = np.concatenate([tail, words]), done + len(words)
            yield np.array([first]), np.array([done - len(words)]), words, np.array([0, len(words)])
            tail = words[-(WINDOW - 1) :]


def windows(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, place in the text, anchor) of every window."""
    n = np.maximum(np.diff(bounds) - WINDOW + 1, 0)
    text = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    if not len(text):
        return text, place, np.zeros(0, U64)
    found, begin = shingle_hashes(words, bounds, ANCHOR)
    at = begin[text] + place
    anchor = found[at]
    for k in range(1, WINDOW - ANCHOR + 1):
        np.minimum(anchor, found[at + k], out=anchor)
    return text, place, mix(anchor)


def edges(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The hash of every window."""
    found, begin = shingle_hashes(words, bounds, WINDOW)
    return found[np.repeat(np.diff(bounds) >= WINDOW, np.diff(begin))]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for rows, _, words, bounds in worded(batch.column(1)):
            text, _, anchor = windows(words, bounds)
            new = np.append(True, (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1]))[: len(text)]
            yield pa.RecordBatch.from_arrays([pa.array(anchor[new].view(np.int64)), pa.array(ids[rows[text[new]]])], ["anchor", "row"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of (anchor, row), sorted, those whose anchor several documents have.

    What lies beyond the ends of a partition is unknown, so its outermost rows stay too.
    """
    anchor, row, first = np.zeros(0, np.int64), np.zeros(0, np.int64), True
    for batch in batches:
        if not len(batch):
            continue
        anchor = np.concatenate([anchor, batch.column(0).to_numpy()])
        row = np.concatenate([row, batch.column(1).to_numpy()])
        new = np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))
        anchor, row = anchor[new], row[new]
        same = anchor[1:] == anchor[:-1]
        hit = np.append(first, same) | np.append(same, False)
        yield pa.RecordBatch.from_arrays([pa.array(anchor[:-1][hit[:-1]]), pa.array(row[:-1][hit[:-1]])], ["anchor", "row"])
        anchor, row, first = anchor[-1:], row[-1:], bool(hit[-1])
    yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(row)], ["anchor", "row"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, doc_id, place, hashes) of runs of windows whose anchors are wanted."""
    for batch in batches:
        anchors = np.unique(batch.column(3).flatten().to_numpy())
        texts = pa.array(_unpacked(batch.column(2)), pa.large_binary()).cast(pa.large_string())
        for rows, before, words, bounds in worded(texts):
            text, place, anchor = windows(words, bounds)
            hit = np.flatnonzero(np.isin(anchor.view(np.int64), anchors))
            if not len(hit):
                continue
            hashes = edges(words, bounds)
            starts = np.flatnonzero(np.append(True, (np.diff(hit) > 1) | (np.diff(text[hit]) != 0)))
            head = hit[starts]
            of = pa.array(rows[text[head]])
            offsets = pa.array(np.append(starts, len(hit)).astype(np.int32))
            lists = pa.ListArray.from_arrays(offsets, pa.array(hashes[hit].view(np.int64)))
            places = pa.array(before[text[head]] + place[head])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(of), batch.column(1).take(of), places, lists], ["row", "doc_id", "place", "hashes"])


def _checksums(text: bytes) -> np.ndarray:
    """Sums over the first 0, 1, ... windows of a text, each counted with the upper half of its hash."""
    sums = [np.zeros(1, np.int64)]
    for _, _, words, bounds in worded(pa.array([text], pa.binary()).cast(pa.string())):
        sums.append(sums[-1][-1] + np.cumsum((edges(words, bounds) >> U64(32)).astype(np.int64)))
    return np.concatenate(sums)


def without(text: bytes, spans: list[dict]) -> tuple[bytes, int, int]:
    """(text without the words of ``spans``, its number of words, number removed).

    The words that stay are joined by one space.  A span is a first window, a number of windows
    and their checksum.
    """
    sums = _checksums(text) if spans else None
    change = {}
    for span in spans:
        start, end = span["place"], span["place"] + span["length"]
        if end < len(sums) and sums[end] - sums[start] == span["check"]:
            change[start] = change.get(start, 0) + 1
            change[end + WINDOW - 1] = change.get(end + WINDOW - 1, 0) - 1
    removed, depth, begin = [], 0, 0  # disjoint stretches of words
    for at in sorted(change):
        if not depth:
            begin = at
        depth += change[at]
        if not depth:
            removed.append((begin, at))
    kept, n, gone = [], 0, 0
    for start, end in cuts(text):
        words = text[start:end].split()
        left, at = [], 0
        while gone < len(removed) and removed[gone][0] < n + len(words):
            left += words[at : max(removed[gone][0] - n, at)]
            at = removed[gone][1] - n
            if at > len(words):
                break
            gone += 1
        left += words[at:]
        n += len(words)
        if left:
            kept.append(b" ".join(left))
    return b" ".join(kept), n, sum(end - start for start, end in removed)


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = fresh_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` with each text as a Zstandard frame."""
    at, names = docs.columns.index("text"), docs.columns
    fields = [F.lit(None).cast("binary").alias(x) if x == "text" else F.col(x) for x in names]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            texts = batch.column(at).cast(pa.large_binary())
            packed = pa.array((tool.compress(x.as_buffer()) if x.is_valid else None for x in texts), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], packed, *batch.columns[at + 1 :]], names)

    return docs.mapInArrow(pack, docs.select(fields).schema)


def _unpacked(texts: pa.Array) -> Iterator[bytes]:
    tool = zstandard.ZstdDecompressor()
    return (tool.decompress(x.as_buffer()) if x.is_valid else b"" for x in texts)


def paths(runs: DataFrame) -> DataFrame:
    """(hash, source, length, check) of every path that several documents have.

    ``hash`` is that of its first window, ``source`` the smallest id of a document with it.
    """
    before = F.concat(F.array(F.lit(0).cast("long")), "hashes")
    one = F.posexplode(F.arrays_zip(F.col("hashes").alias("hash"), before.alias("before"))).alias("k", "edge")
    every = runs.select("doc_id", "row", "place", one).where("edge.hash is not null")
    # Half of the row's hash tells rows of one id apart.
    first = F.min(F.struct("doc_id", F.shiftright("row", 32).cast("int").alias("row"), (F.col("place") + F.col("k")).cast("int").alias("place")))
    found = every.groupBy("edge.hash").agg(
        first.alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"), F.min("edge.before").alias("before"), F.max("edge.before").alias("other")
    )
    found = _stored(found.where("first.doc_id < last"), "shared-windows")
    ahead = found.select(F.col("hash").alias("before"), F.col("n").alias("n_before"))
    joined = found.join(ahead, "before", "left")
    inner = F.coalesce((F.col("before") == F.col("other")) & (F.col("n") == F.col("n_before")), F.lit(False))
    order = Window.partitionBy("first.doc_id", "first.row").orderBy("first.place")
    numbered = joined.select("hash", "first", (~inner).alias("head")).withColumn("path", F.count(F.when(F.col("head"), 1)).over(order))
    return numbered.groupBy(F.col("first.doc_id").alias("source"), F.col("first.row"), "path").agg(
        F.max(F.when(F.col("head"), F.col("hash"))).alias("hash"), F.count("*").alias("length"), F.sum(F.shiftrightunsigned("hash", 32)).alias("check")
    )


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) without the words of repeated windows.

    ``n_words`` and ``n_removed`` count a text's words and those removed; columns of these names
    are replaced.  The words left are joined by one space.
    """
    ship_package(docs.sparkSession)
    free_shuffles_early(docs.sparkSession)
    docs = docs.drop("n_words", "n_removed").withColumn("text", F.col("text").cast("string"))
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text").where("doc_id is not null and text is not null")
    anchors = texts.select("row", "text").mapInArrow(_anchors, "anchor long, row long")
    anchors = anchors.repartitionByRange("anchor", "row").sortWithinPartitions("anchor", "row").mapInArrow(_shared, "anchor long, row long")
    anchors = anchors.groupBy("row").agg(F.collect_list("anchor").alias("anchors"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    runs = _packed(texts).join(anchors, "row").select("row", "doc_id", "text", "anchors")
    runs = _stored(runs.mapInArrow(_runs, f"row long, doc_id {kind}, place long, hashes array<long>"), "window-runs")

    heads = _stored(paths(runs), "shared-paths").select("hash", "source", "length", "check")
    starts = runs.select("row", "doc_id", "place", F.posexplode("hashes").alias("k", "hash")).join(heads, "hash").where("source < doc_id")
    spans = starts.select("row", F.struct((F.col("place") + F.col("k")).alias("place"), "length", "check").alias("span")).distinct()
    spans = spans.groupBy(F.col("row").alias("__row")).agg(F.collect_list("span").alias("__spans"))
    found = _packed(docs.withColumn("__row", F.xxhash64("doc_id", "text"))).join(spans, "__row", "left").drop("__row")
    at, names = docs.columns.index("text"), [*docs.columns, "n_words", "n_removed"]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [without(text, spans.as_py() or []) for text, spans in zip(_unpacked(batch.column(at)), batch.column(len(names) - 2))]
            kept, n, gone = zip(*rows) if rows else ((), (), ())
            columns = batch.columns[:-1]
            columns[at] = pa.array(kept, pa.large_binary()).cast(pa.large_string()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n, pa.int64()), pa.array(gone, pa.int64())], names)

    return found.mapInArrow(remove, docs.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema)


def unrepeated_words(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document are repeated passages, and a digest of the others."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
