"""Find groups of documents with nearly the same word sequences: an exact n-gram Jaccard join.

A document is the set of its 5-word shingles.  Two documents link if their sets' Jaccard
similarity is at least 3/4, and a group is all that links connect.

1. Shingles are ordered from rare to frequent, as counted over the whole corpus.  Similar sets
   share one of their first quarter of shingles, so only those are indexed.  Equal sets are
   indexed once.
2. In every inverted list the other members are searched with the one that has the fewest rarer
   shingles.  A large group of near copies so becomes one group without pairs of all its members.
3. Lists that still hold different groups are joined with themselves, across groups only.
4. Each set has a bitmap, in which every shingle turns one bit over.  Two bitmaps differ in at most as
   many bits as the sets in shingles, so most pairs that share only a passage go before any set is sent.
5. A search answers T-occurrence queries: it merges the short inverted lists of the searched
   set's shingles, probes the long ones by binary search for documents that can still reach the
   required overlap (DivideSkip), and keeps those that do.

Shingles are compared by 56-bit hashes.  Documents with fewer than five words have one shingle,
their whole sequence.  Null, empty and blank texts have none and link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabulon.llm.components import components
from tabulon.llm.words import U64, ngram_counts, pieces, shingle_hashes, word_hashes
from tabulon.session import free_shuffles_early, fresh_path, ship_package
from tabulon.sources.tables import table_path

WIDTH = 5
BITS = 20
#: Shingles that occur more than 2**HOT times have their lists dealt over several tasks.
HOT = 12
#: Documents searched at once.
RECORDS = 256


def ordered_sets(column: pa.Array, classes: np.ndarray) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, rare ones first: a frequency class above 56 bits of hash."""
    mask = U64(len(classes) - 1)
    for first, last, data, offsets in pieces(column):
        found, begin = shingle_hashes(*word_hashes(data, offsets), WIDTH)
        keys = (classes[(found & mask).astype(np.int64)].astype(U64) << U64(56)) | (found >> U64(8))
        for k in range(last - first):
            yield np.unique(keys[begin[k] : begin[k + 1]])


def bitmap(keys: np.ndarray) -> np.ndarray:
    """One bit or more for each shingle of a set, turned over by every shingle that falls on it; a power of two of words."""
    size = 64 << max(0, (len(keys) - 1) // 64).bit_length()
    odd = np.bincount((keys & U64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _required(a: Column | np.ndarray, b: Column | np.ndarray) -> Column | np.ndarray:
    """Least overlap, times 175, of similar sets with so many shingles."""
    return 75 * (a + b)


def search(asked: np.ndarray, records: list[np.ndarray]) -> np.ndarray:
    """Numbers of the records whose similarity to ``asked`` is at least 3/4; all are sorted sets."""
    sizes = np.array([len(x) for x in records])
    need = -(-_required(len(asked), sizes) // 175)
    keys, owner = np.concatenate(records), np.repeat(np.arange(len(records)), sizes)
    at = np.minimum(np.searchsorted(asked, keys), len(asked) - 1)
    hit = asked[at] == keys
    at, owner = at[hit], owner[hit]  # owners ascend within each list once sorted by shingle
    order = np.argsort(at, kind="stable")
    at, owner = at[order], owner[order]
    lengths = np.bincount(at, minlength=len(asked))
    begin = np.concatenate([[0], np.cumsum(lengths)])
    # Lists set aside: fewer than the least overlap, so that every answer is in a short list.
    longest = np.argsort(-lengths, kind="stable")[: min(int(need.min()) - 1, int(need.min() / (1 + np.log2(1 + lengths.max())))) ]
    short = np.ones(len(asked), bool)
    short[longest] = False
    counts = np.bincount(owner[short[at]], minlength=len(records))
    left = np.flatnonzero((counts > 0) & (counts + len(longest) >= need))
    for done, k in enumerate(longest):
        held = owner[begin[k] : begin[k + 1]]
        if len(held) and len(left):
            counts[left] += held[np.minimum(np.searchsorted(held, left), len(held) - 1)] == left
            left = left[counts[left] + len(longest) - done - 1 >= need[left]]
    return left[counts[left] >= need[left]]


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a table in the shared folder, whose size Spark knows when it plans joins."""
    path = fresh_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the ``pairs`` (a, b) that are similar; ``sets`` holds (id, keys)."""
    asked = pairs.groupBy("a").agg(F.ceil(F.count("*") / (16 * RECORDS)).cast("int").alias("parts"))
    records = pairs.join(asked, "a").withColumn("part", F.pmod(F.xxhash64("b"), "parts").cast("int"))
    records = records.join(sets.withColumnRenamed("id", "b"), "b").select("a", "part", "b", "keys")
    asked = asked.select("a", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"))
    asked = asked.join(sets.withColumnRenamed("id", "a"), "a").select("a", "part", F.lit(None).cast("long").alias("b"), "keys")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, keys, ids, held = None, None, [], []

        def found() -> pa.RecordBatch:
            similar = [ids[k] for k in search(keys, held)] if held else []
            ids.clear()
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([query] * len(similar), pa.int64()), pa.array(similar, pa.int64())], ["a", "b"])

        for batch in batches:
            for a, b, data in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3)):
                data = np.frombuffer(data.as_buffer(), U64)
                if b is None:
                    if held:
                        yield found()
                    query, keys = a, data.copy()
                    continue
                ids.append(b)
                held.append(data.copy())
                if len(held) == RECORDS:
                    yield found()
        if held:
            yield found()

    both = asked.union(records).repartition("a", "part").sortWithinPartitions("a", "part", F.col("b").asc_nulls_first())
    return both.mapInArrow(answer, "a long, b long")


def _possible(a: str, b: str) -> Column:
    """Whether two members of a list can be similar, if the list's shingle is the first they share."""
    n_a, n_b, at_a, at_b = (F.col(f"{x}.{y}") for y in ("n", "at") for x in (a, b))
    return (100 * F.least(n_a, n_b) >= 75 * F.greatest(n_a, n_b)) & (175 * F.least(n_a - at_a, n_b - at_b) >= _required(n_a, n_b))


def _alike(a: str, b: str) -> Column:
    """Whether two sets can be similar by their bitmaps, if their sizes are; the longer bitmap is folded to the shorter one's length."""
    size = F.least(F.size(f"{a}.bits"), F.size(f"{b}.bits"))

    def folded(x: str, i: Column) -> Column:
        return F.get(f"{x}.bits", i).bitwiseXOR(F.coalesce(F.get(f"{x}.bits", i + size), F.lit(0).cast("long")))

    bits = F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0), lambda n, i: n + F.bit_count(folded(a, i).bitwiseXOR(folded(b, i))))
    return 7 * bits <= F.col(f"{a}.n") + F.col(f"{b}.n")


def similar_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, row, n_shingles, component_id) of every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest document id of the group, null ids aside; ``row`` is a
    hash of id and text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    free_shuffles_early(spark)
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.xxhash64("doc_id", "text").alias("row"))
    counts = ngram_counts(docs, BITS, (WIDTH,))
    classes = spark.sparkContext.broadcast(np.ceil(np.log2(np.maximum(counts, 1))).astype(np.uint8))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                piece = batch.slice(start, 1000)
                rows = [(len(x), xxhash.xxh64_intdigest(x.tobytes()), x[: len(x) - -(-3 * len(x) // 4) + 1].view(np.int64), bitmap(x)) for x in ordered_sets(piece.column(1), classes.value)]
                n, ids, *arrays = zip(*rows)
                columns = [pa.array(n, pa.int64()), pa.array(np.array(ids, U64).view(np.int64)), *(pa.array(x, pa.list_(pa.int64())) for x in arrays)]
                yield pa.RecordBatch.from_arrays([piece.column(0), piece.column(2), *columns], ["doc_id", "row", "n", "id", "prefix", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    facts = _stored(docs.mapInArrow(index, f"doc_id {kind}, row long, n long, id long, prefix array<long>, bits array<long>"), "shingle-sets")

    # (key, member) of every indexed shingle that several sets have.
    once = facts.where("n > 0").groupBy("id").agg(F.first("n").alias("n"), F.first("prefix").alias("prefix"))
    postings = once.select("id", "n", F.posexplode("prefix").alias("at", "key"))
    extra = F.greatest(F.shiftrightunsigned("key", 56) - HOT, F.lit(0)).cast("int")
    postings = postings.withColumn("part", F.pmod("id", F.expr("1L") * F.pow(F.lit(2), extra).cast("long")))
    listed = postings.withColumn("members", F.count("*").over(Window.partitionBy("key", "part"))).where((F.col("members") > 1) | (extra > 0))
    lists = _stored(listed.select("key", F.struct("at", "id", "n").alias("member")), "shingle-lists")

    def sets_of(pairs: DataFrame) -> DataFrame:
        """(id, keys) of the sets in ``pairs``, made from their texts again."""
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        wanted = _stored(wanted.join(facts.groupBy("id").agg(F.min("row").alias("row")), "id"), "sets-to-compare")
        texts = docs.select("row", "text").join(wanted, "row").select("id", "text")
        return _stored(texts.mapInArrow(whole, "id long, keys binary"), "compared-sets")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # repeated rows have one set in each task
        for batch in batches:
            new = [x not in seen and not seen.add(x) for x in batch.column(0).to_pylist()]
            batch = batch.filter(pa.array(new, pa.bool_()))
            keys = pa.array((x.tobytes() for x in ordered_sets(batch.column(1), classes.value)), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), keys], ["id", "keys"])

    bitmaps = facts.where("n > 0").groupBy("id").agg(F.first(F.struct("n", "bits")).alias("set"))

    def alike(pairs: DataFrame) -> DataFrame:
        """The different ones of the ``pairs`` (a, b) that can be similar by their bitmaps."""
        pairs = pairs.distinct().join(bitmaps.toDF("a", "set_a"), "a").join(bitmaps.toDF("b", "set_b"), "b")
        return pairs.where(_alike("set_a", "set_b")).select("a", "b")

    firsts = lists.groupBy("key").agg(F.min("member").alias("first"))
    pairs = lists.join(firsts, "key").where("first.id != member.id").where(_possible("first", "member"))
    pairs = _stored(alike(pairs.select(F.col("first.id").alias("a"), F.col("member.id").alias("b"))), "pairs")
    links = _links(pairs, sets_of(pairs)).checkpoint()

    groups = components(links)
    grouped = lists.withColumn("id", F.col("member.id")).join(groups, "id", "left")
    grouped = grouped.select("key", "member", F.coalesce("component", "id").alias("component"))
    mixed = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("key")
    grouped = grouped.join(mixed, "key")
    a, b = (grouped.select("key", F.col("member").alias(x), F.col("component").alias(f"component_{x}")) for x in "ab")
    more = a.join(b, "key").where("a.id < b.id and component_a != component_b").where(_possible("a", "b"))
    more = alike(more.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")))
    more = _stored(more.join(pairs, ["a", "b"], "left_anti"), "more-pairs")
    groups = components(links.union(_links(more, sets_of(more))))

    found = facts.join(groups, "id", "left").select("doc_id", "row", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("group"))
    smallest = found.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    own = F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id"))
    return found.join(smallest, "group", "left").select("doc_id", "row", "n_shingles", own.alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without all but one document of each group: the one of smallest id."""
    groups = similar_groups(docs.select("doc_id", "text"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    kept = groups.where("n_shingles > 0").groupBy("component_id").agg(first.alias("first")).select(F.col("first.row").alias("__row"))
    kept = kept.union(groups.where("n_shingles = 0").select("row")).distinct()
    rows = docs.withColumn("__row", F.xxhash64("doc_id", "text")).join(kept, "__row")
    again = Window.partitionBy("__row").orderBy(F.lit(0))  # repeated rows are copies too
    return rows.withColumn("__again", F.row_number().over(again)).where("__again = 1").drop("__row", "__again")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of nearly equal documents that each document is in."""
    return similar_groups(spark.read.parquet(table_path(root, "documents"))).drop("row")
