"""Document fingerprints by consistent weighted sampling, in DataFrame functions only.

The terms of a text are its words, weighted by how often they occur.  For each of the
samples every weighted term gets a height from gamma and uniform variates that hang on the
term alone, and the lowest term is the sample.  Two texts have the same sample with a
probability equal to their generalised Jaccard similarity (sum of smaller weights over sum of
larger weights), so the share of equal samples estimates it.

A text without words has an empty fingerprint; two of those are alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.sources.tables import table_path

#: The standard error of a likeness of 0.5 is 0.063.
SAMPLES = 64
#: Samples that one row of the aggregation yields; more make its generated code too long to compile well.
AT_ONCE = 4
#: A text's lowest term lies below this height over its number of words, but for once in 10**10 samples.
REACH = 24.0
BLANKS = r"[\x20\x09-\x0D]+"
MIN_LONG = -(1 << 63)


def _draws(number: int, reach: Column) -> list[Column]:
    """What one sample draws for a term, whatever the term's weight.

    Logarithms take most of the time, so they are left out where the term's least possible height,
    times its weight, is over ``reach``.
    """
    first, second = (F.xxhash64("__term", "__group", F.lit(2 * number + i)) for i in (0, 1))

    def bits(key: Column, shift: int, n: int) -> Column:  # a number between 0 and 1
        return (F.shiftrightunsigned(key, shift).bitwiseAND(F.lit((1 << n) - 1)) + F.lit(0.5)) * F.lit(1 / (1 << n))

    a, b, c = bits(first, 0, 32) * bits(first, 32, 32), bits(second, 0, 21), bits(second, 21, 21)
    least = a * (2 - b - c)  # as -log(x) is at least 1 - x
    drawn = {"first": first, "least": least, "shift": bits(second, 42, 22)}
    drawn |= {"gamma": F.when(least <= reach, -F.log(a)), "other": F.when(least <= reach, F.log(-F.log(b * c)))}
    return [x.alias(f"__{name}{number}") for name, x in drawn.items()]


def _sample(number: int, kind: int) -> Column:
    """Height and identity of a weighted term, packed so that the lowest term has the least value.

    Terms out of reach come after all others, in an order of their own.
    """
    first, least, shift, gamma, other = (F.col(f"__{name}{number}") for name in ("first", "least", "shift", "gamma", "other"))
    level = F.floor(F.col(f"__log{kind}") / gamma + shift)
    height = other - gamma * (level - shift + 1)
    low = F.lit(0xFFFFFFFF)
    identity = (first.bitwiseAND(low) + level * F.lit(0x9E3779B1)).bitwiseAND(low)
    near = F.shiftleft(F.floor((height + 128) * float(1 << 23)), 32).bitwiseOR(identity)
    reach = F.col(f"__reach{kind}")
    return F.when(least <= reach, near).when(least > reach, first.bitwiseAND(low).bitwiseOR(F.lit(0x7FFFFFFF << 32)))


def samples(texts: DataFrame, keys: list[str], columns: list[str], number: int = SAMPLES) -> DataFrame:
    """(keys, columns) with each text replaced by its fingerprint: ``number`` samples, null without words.

    A row's texts should be alike: what a sample draws for a term is computed once for all of them.
    ``keys`` identify a row.  If ``texts`` is already partitioned by some of them, nothing is shuffled.
    """
    kinds = range(len(columns))
    words = [F.struct(F.lit(k).alias("kind"), F.filter(F.split(c, BLANKS), lambda w: w != "").alias("words")) for k, c in enumerate(columns)]
    each = texts.select(*keys, F.explode(F.array(*words)).alias("__x"))
    terms = each.select(*keys, F.col("__x.kind").alias("__kind"), F.size("__x.words").alias("__size"), F.explode_outer("__x.words").alias("__word"))
    facts = [(F.count(F.when(F.col("__kind") == k, F.col("__word"))).alias(f"__n{k}"), F.max(F.when(F.col("__kind") == k, F.col("__size"))).alias(f"__size{k}")) for k in kinds]
    terms = terms.groupBy(*keys, F.xxhash64("__word").alias("__term")).agg(*[x for pair in facts for x in pair])
    logs = [F.when(F.col(f"__n{k}") > 0, F.log(f"__n{k}")).alias(f"__log{k}") for k in kinds]
    reaches = [F.when(F.col(f"__n{k}") > 0, REACH * F.col(f"__n{k}") / F.col(f"__size{k}")).alias(f"__reach{k}") for k in kinds]
    terms = terms.select(*keys, "__term", *logs, *reaches)
    groups = terms.withColumn("__group", F.explode(F.array(*map(F.lit, range(number // AT_ONCE)))))
    reach = F.greatest(F.lit(0.0), *[f"__reach{k}" for k in kinds])
    drawn = groups.select(*keys, "__group", *[f"__{name}{k}" for name in ("log", "reach") for k in kinds], *[x for i in range(AT_ONCE) for x in _draws(i, reach)])
    lowest = [F.array(*[F.min(_sample(i, k)).bitwiseAND(F.lit(0xFFFFFFFF)) for i in range(AT_ONCE)]).alias(f"__lowest{k}") for k in kinds]
    found = drawn.groupBy(*keys, "__group").agg(*lowest)
    ordered = found.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("__group", *[f"__lowest{k}" for k in kinds]))).alias("__all"))
    return ordered.select(*keys, *[F.flatten(F.col(f"__all.__lowest{k}")).alias(c) for k, c in enumerate(columns)])


def likeness(a: str, b: str) -> Column:
    """Share of equal samples, from 0 to 1."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), lambda same: same)) / F.size(a)


def as_text(fingerprint: str) -> Column:
    """Eight hexadecimal digits for each sample."""
    return F.concat_ws("", F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")))


def with_next(docs: DataFrame, ranges: int) -> DataFrame:
    """Deal (doc_id, text) over ranges of ascending id, each followed by the first row of the next.

    Adds ``part`` and ``row``, which identify a row and order it, and ``guest``: true for those repeated
    first rows, which let every range look one row ahead.  The last range is followed by the very first row.
    A null id comes first; equal ids are ordered by text.  ``docs`` may hold these two columns only.
    """
    at = F.coalesce(F.col("doc_id").cast("long"), F.lit(MIN_LONG))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), at.alias("at"))
    shares = F.array(*[F.lit(i / ranges) for i in range(1, ranges)]) if ranges > 1 else F.array(F.lit(0.5))
    bounds = sorted(set(docs.agg(F.percentile_approx("at", shares, F.lit(100 * ranges))).first()[0] or []))
    part = F.size(F.filter(F.array(*map(F.lit, bounds or [0])), lambda bound: bound <= F.col("at")))
    dealt = docs.withColumn("part", part)
    firsts = sorted(dealt.groupBy("part").agg(F.min("at")).collect())
    before = {first: firsts[k - 1][0] for k, (_, first) in enumerate(firsts)}
    guests = docs.where(F.col("at").isin(list(before))).groupBy("at").agg(F.first("doc_id").alias("doc_id"), F.min("text").alias("text"))
    earlier = F.create_map(*[F.lit(x) for pair in before.items() for x in pair]) if before else F.create_map(F.lit(0), F.lit(0))
    guests = guests.select("doc_id", "text", "at", earlier[F.col("at")].alias("part"), F.lit(True).alias("guest"))
    both = dealt.withColumn("guest", F.lit(False)).unionByName(guests)
    return both.withColumn("row", F.row_number().over(Window.partitionBy("part").orderBy("guest", "at", "text"))).drop("at")


def edited_fingerprints(docs: DataFrame, ranges: int | None = None, number: int = SAMPLES) -> DataFrame:
    """Fingerprints of all ``docs`` (doc_id, text) and of their edited texts, with their likeness.

    In an edited text the last half is replaced by as much from the start of the next document.
    """
    ranges = ranges or 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = Window.partitionBy("part").orderBy("row")
    n, half = F.length("text"), F.expr("length(text) div 2")
    following = F.lead("text").over(ordered)
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring(following, F.lit(1), half))
    texts = with_next(docs, ranges).withColumn("edited", edited)
    facts = texts.select("part", "row", "guest", "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    # The id goes along, so that both branches read one shuffle of the same columns.
    both = texts.select("part", "row", "doc_id", F.col("text").alias("own"), F.col("edited").alias("changed"))
    prints = samples(both, ["part", "row", "doc_id"], ["own", "changed"], number).drop("doc_id")
    found = facts.join(prints, ["part", "row"]).withColumn("following", F.lead("own").over(ordered)).where("not guest")
    return found.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text("own").alias("fingerprint"),
        as_text("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"),
        likeness("own", "following").alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and its edited text."""
    return edited_fingerprints(spark.read.parquet(table_path(root, "documents")).select("doc_id", "text"))
