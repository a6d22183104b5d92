"""Mix the sources of a corpus to target weights, dealt over output shards.

1. Each source gets a target in words: its share by weight, at most ``MOST_PASSES`` times
   its own size; what a capped source leaves is shared among the others.
2. A source's documents are dealt by hash into blocks of about ``block_words`` words, which
   are numbered in a random order.  The mix takes whole passes over the blocks, then a
   partial pass that ends inside one block, where documents are taken while they fit.
   This fixes the exact number of blocks a source gives: its quota.
3. A splitting tree deals the quotas over the shards: at each node the left half of the
   shards draws its blocks from the node's blocks without replacement, a multivariate
   hypergeometric draw.  Every shard so gets disjoint ranges of each source's blocks.
4. Within its shard a document stands at a random place.

The driver holds one row per source.  A document without words is in no mix; null texts
count as empty; rows without a source form a source of their own.  Equal seeds give equal
mixes.  Rows with equal ids are separate documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.session import fresh_path, ship_package
from tabulon.sources.tables import table_path

WEIGHTS = (5.0, 2.0, 1.0)
MOST_PASSES = 3
#: Blocks whose words are summed up in one task.
BLOCKS_PER_SUM = 4096
#: Columns that :func:`draw` adds.
ADDED = ("size", "source_size", "target", "shards", "place")


def word_count(text: str | Column = "text") -> Column:
    """Runs of anything but space and the control characters 9 to 13; 0 for null."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: Sequence[int], weights: Sequence[float], most: float = MOST_PASSES) -> list[float]:
    """Shares of the total by weight, none above ``most`` times its size."""
    out, left, rest = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while left:
        unit = rest / sum(weights[i] for i in left)
        full = {i for i in left if weights[i] * unit > most * sizes[i]}
        for i in full or left:
            out[i] = float(most * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        rest -= sum(out[i] for i in full)
        left -= full
    return out


def shard_ranges(quotas: np.ndarray, shards: int, wanted: range, seed: int) -> Iterator[tuple[int, int, int, int]]:
    """(source, shard, first block, end) of the wanted shards, from the splitting tree."""

    def split(first: int, end: int, begin: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        if first >= wanted.stop or end <= wanted.start:
            return
        if end - first == 1:
            yield from ((s, first, int(begin[s]), int(begin[s] + counts[s])) for s in np.flatnonzero(counts))
            return
        middle = (first + end) // 2
        drawn = int(counts.sum()) * (middle - first) // (end - first)
        left = np.random.default_rng([seed, first, end]).multivariate_hypergeometric(counts, drawn, method="marginals")
        yield from split(first, middle, begin, left)
        yield from split(middle, end, begin + left, counts - left)

    yield from split(0, shards, np.zeros_like(quotas), quotas)


def _fit(rows: pd.DataFrame) -> pd.DataFrame:
    """The documents of one block that a partial pass takes: in random order, each that still fits."""
    rows = rows.sort_values(["place", "size"])
    room, taken, least = rows["room"].iloc[0], [], None
    for place, size in zip(rows["place"], rows["size"]):
        if size <= room:
            room -= size
            taken.append(place)
        elif least is None or size < least[0]:
            least = (size, place)
    if least and least[0] - room < room:  # one more comes nearer
        taken.append(least[1])
    return pd.DataFrame({"source_no": rows["source_no"].iloc[0], "place": taken})


def draw(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    block_words: int = 200_000,
    shard_words: int = 20_000_000,
    seed: int = 17,
) -> DataFrame:
    """``docs`` (doc_id, text, source, ...) with what the mix takes of each.

    Adds ``size`` (words), ``source_size``, ``target`` (of its source, in words), ``shards``
    (the shard of each copy taken, so its length is the number of copies) and ``place`` (a random number).
    Sources, in ascending order with null last, get ``weights`` in turn.  Columns of ``docs``
    with these names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sized = docs.drop(*ADDED).withColumn("size", word_count())
    sized = sized.withColumn("place", F.xxhash64(F.lit(seed), "doc_id", "size", "text"))

    found = [(r["source"], r["n"]) for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()]
    found.sort(key=lambda x: (x[0] is None, x[0] or ""))
    sizes = [n for _, n in found]
    aims = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))])
    plan = []
    for i, ((source, size), aim) in enumerate(zip(found, aims)):
        passes = min(int(aim // size), MOST_PASSES) if size else 0
        plan.append((i, source, size, aim, passes, aim - passes * size, max(1, math.ceil(size / block_words))))
    columns = "source_no int, source_key string, source_size long, target double, passes int, rest double, blocks long"
    plan = spark.createDataFrame(plan, columns)

    dealt = sized.join(plan, F.col("source").eqNullSafe(F.col("source_key")), "inner").drop("source_key")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("place"), "blocks"))
    words = dealt.groupBy("source_no", "block", "passes", "rest").agg(F.sum("size").alias("words"))
    blocks = _partial_pass(words.withColumn("part", F.expr(f"block div {BLOCKS_PER_SUM}")))
    path = fresh_path(spark, "mix-blocks")
    blocks.write.parquet(path)
    blocks = spark.read.parquet(path)  # (source_no, block, copies, room): room is set where the partial pass ends

    ending = dealt.select("source_no", "block", "place", "size").where("size > 0")
    ending = ending.join(blocks.where("room is not null").select("source_no", "block", "room"), ["source_no", "block"])
    ending = ending.groupBy("source_no", "place").agg(F.sum("size").alias("size"), F.first("room").alias("room"))
    fitted = ending.groupBy("source_no").applyInPandas(_fit, "source_no int, place long").withColumn("fits", F.lit(True))

    shards = _deal(blocks, max(1, math.ceil(sum(aims) / shard_words)), seed)
    out = dealt.join(shards, ["source_no", "block"], "left").join(fitted, ["source_no", "place"], "left")
    last = F.col("room").isNotNull() & F.col("fits").isNull()  # the partial pass ends before this document
    taken = F.when(F.col("size") == 0, F.array().cast("array<int>"))
    taken = taken.when(last, F.expr("slice(drawn, 1, passes)")).otherwise(F.col("drawn"))
    kept = [c for c in sized.columns if c not in ADDED]
    return out.withColumn("shards", F.coalesce(taken, F.array().cast("array<int>"))).select(
        *kept, "size", "source_size", "target", "shards", "place"
    )


def _partial_pass(words: DataFrame) -> DataFrame:
    """How often each block is taken, and the words the partial pass still lacks where it ends."""
    up_to = Window.unboundedPreceding, -1
    parts = words.groupBy("source_no", "part").agg(F.sum("words").alias("n"))
    parts = parts.withColumn("earlier", F.sum("n").over(Window.partitionBy("source_no").orderBy("part").rowsBetween(*up_to)))
    within = F.sum("words").over(Window.partitionBy("source_no", "part").orderBy("block").rowsBetween(*up_to))
    room = F.col("rest") - F.coalesce("within", F.lit(0)) - F.coalesce("earlier", F.lit(0))
    return (
        words.withColumn("within", within)
        .join(parts.drop("n"), ["source_no", "part"])
        .withColumn("room", room)
        .select(
            "source_no",
            "block",
            (F.col("passes") + (F.col("room") > 0).cast("int")).alias("copies"),
            F.when((F.col("room") > 0) & (F.col("room") < F.col("words")), F.col("room")).alias("room"),
        )
    )


def _deal(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """The shard of each copy of each block: (source_no, block, room, drawn)."""
    spark = blocks.sparkSession
    draws = blocks.where("copies > 0").select("source_no", "block", F.explode(F.expr("sequence(1, copies)")).alias("copy"))
    per = {(r["source_no"], r["copy"]): r["n"] for r in draws.groupBy("source_no", "copy").agg(F.count("*").alias("n")).collect()}
    quotas = np.zeros(max([s for s, _ in per], default=-1) + 1, np.int64)
    for (s, _), n in per.items():
        quotas[s] += n

    def leaves(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                wanted = range(int(frame["id"].min()), int(frame["id"].max()) + 1)
                rows = list(shard_ranges(quotas, shards, wanted, seed))
                yield pd.DataFrame(rows, columns=["source_no", "shard", "first", "end"])

    ranges = spark.range(shards).mapInPandas(leaves, "source_no int, shard int, first long, end long")
    dealt = ranges.select("source_no", "shard", F.explode(F.expr("sequence(first, end - 1)")).alias("number"))
    # Blocks are numbered in passes: all blocks of pass 1, then those of pass 2, and so on.
    per_pass = Window.partitionBy("source_no", "copy", "part")
    draws = draws.withColumn("part", F.expr(f"block div {BLOCKS_PER_SUM}"))
    before = draws.groupBy("source_no", "copy", "part").agg(F.count("*").alias("n"))
    order = Window.partitionBy("source_no").orderBy("copy", "part").rowsBetween(Window.unboundedPreceding, -1)
    before = before.select("source_no", "copy", "part", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"))
    numbered = draws.withColumn("row", F.row_number().over(per_pass.orderBy("block"))).join(before, ["source_no", "copy", "part"])
    numbered = numbered.select("source_no", "block", "copy", (F.col("before") + F.col("row") - 1).alias("number"))
    drawn = numbered.join(dealt, ["source_no", "number"]).groupBy("source_no", "block")
    drawn = drawn.agg(F.sort_array(F.collect_list(F.struct("copy", "shard"))).alias("copies"))
    drawn = drawn.select("source_no", "block", F.col("copies.shard").alias("drawn"))
    return blocks.select("source_no", "block", "room").join(drawn, ["source_no", "block"], "left")


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: a row of ``docs`` for each copy taken, gathered by shard in random order.

    The columns are those of ``docs``, but for any that :func:`draw` replaces.  Settings are those of :func:`draw`.
    """
    drawn = draw(docs, **settings)
    kept = [c for c in docs.columns if c not in ADDED]
    copies = drawn.select("*", F.posexplode("shards").alias("__copy", "__shard"))
    mixed = copies.repartition("__shard").withColumn("__order", F.xxhash64("place", "__copy"))
    return mixed.sortWithinPartitions("__shard", "__order").select(*kept)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a 5:2:1 mix of all documents' sources takes of each document, in words."""
    drawn = draw(spark.read.parquet(table_path(root, "documents")).select("doc_id", "text", "source"))
    copies = F.size("shards")
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), "shards")
