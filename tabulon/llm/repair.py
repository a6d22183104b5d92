"""Repair the turn structure of conversations at the least cost.

A repaired conversation has an optional system turn and then pairs of a user's and an
assistant's turn, or no turn at all.  Turns are kept, given another role or deleted, and empty
ones are inserted; ``COSTS`` names the prices.  Blank and repeated turns must go.

1. A conversation becomes a signature, one character for the role and fault of each turn.
2. Different signatures are sorted by their ends, so that neighbours share a suffix.  Suffixes
   are the nodes of an automaton (a DAWG minimised from the end).  What a node still costs, and
   the first edit of the best way on, is worked out once for each grammar state and serves all
   conversations with that suffix.
3. The edits are applied to the turns as these stream by, ordered by conversation.

Turns are ordered by number, unnumbered ones first; those of one number by role and a
digest of their text.  Null texts are blank, null roles are neither system, user nor assistant.  Turns without
a conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.session import fresh_path, ship_package

#: Prices of the edits; a turn that stops in mid-sentence costs TRUNCATED more unless it is deleted.
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
TRUNCATED = 5
BLANKS = " \t\n\x0b\x0c\r"
#: Grammar states: at the start, after the system's, a user's and an assistant's turn; the role that must follow.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = ("user", "user", "assistant", "user")
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
GONE = "-"

Node = tuple[list[int], list[str]]


def _follow(state: int, initial: str) -> int | None:
    """The state after a turn of this role, if it may come now."""
    allowed = initial == NEXT[state][0] or (state == START and initial == "s")
    return AFTER[initial] if allowed else None


def _node(sign: str | None, rest: Node | None) -> Node:
    """(cost to go, first edit) for each state, before a turn of signature ``sign``; None is the end."""
    costs, edits = [], []
    for state in range(4):
        options = [(0, "")] if sign is None and state in (START, ASSISTANT) else []
        if sign is not None:
            options.append((COSTS["D"] + rest[0][state], "D"))
            if sign != GONE:
                more = TRUNCATED * sign.isupper()
                options.append((COSTS["R"] + more + rest[0][AFTER[NEXT[state][0]]], "R"))
                kept = _follow(state, sign.lower())
                if kept is not None:
                    options.append((COSTS["K"] + more + rest[0][kept], "K"))
        cost, edit = min(options, default=(1 << 60, ""))
        costs.append(cost)
        edits.append(edit)
    for _ in range(3):  # an inserted turn leads to another state of the same node
        for state in range(4):
            other = (COSTS["I"] + costs[AFTER[NEXT[state][0]]], "I")
            if other < (costs[state], edits[state]):
                costs[state], edits[state] = other
    return costs, edits


def audits(signatures: Iterator[str]) -> Iterator[tuple[str, int, str]]:
    """(signature, cost, edits) of signatures sorted by their ends; of equally cheap edits the first in ASCII order."""
    nodes, before = [_node(None, None)], ""
    for signature in signatures:
        back = signature[::-1]
        del nodes[len(commonprefix([before, back])) + 1 :]
        for sign in back[len(nodes) - 1 :]:
            nodes.append(_node(sign, nodes[-1]))
        left, state, edits = len(back), START, []
        while edit := nodes[left][1][state]:
            edits.append(edit)
            if edit == "K":
                state = _follow(state, back[left - 1].lower())
            elif edit != "D":
                state = AFTER[NEXT[state][0]]
            left -= edit != "I"
        yield signature, nodes[-1][0][START], "".join(edits)
        before = back


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held), schema.types)], schema=schema)


def _facts(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Counts of each conversation's faults, and its signature, from (conv_id, turn, role, digest, last character)."""
    for conversation, turns in groupby(rows, key=itemgetter(0)):
        low = high = before = initial = None
        numbers = blank = duplicate = truncated = illegal = 0
        seen, signature = set(), []
        for _, turn, role, digest, last in turns:
            if turn is not None:
                low, high, numbers = turn if low is None else low, turn, numbers + (turn != before)
                before = turn
            was, initial = initial, (role or " ")[0]
            illegal += was is not None and was + initial not in ("su", "ua", "au")
            sign = initial if initial in AFTER else "o"
            if not last:
                blank, sign = blank + 1, GONE
            elif digest in seen:
                duplicate, sign = duplicate + 1, GONE
            elif last not in ".!?":
                truncated, sign = truncated + 1, sign.upper()
            seen.add(digest)
            signature.append(sign)
        gaps = 0 if low is None else high - low + 1 - numbers
        yield conversation, gaps, blank, duplicate, truncated, illegal, "".join(signature)


def _ordered(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, digest, last, text); ``digest`` tells different turns apart, ``last`` is the last visible character."""
    role, text = F.col("role").cast("string"), F.col("text").cast("string")
    same = F.concat(F.coalesce(F.concat(F.lit("+"), role), F.lit("")), F.lit("\0"), F.coalesce(text, F.lit("")))
    last = F.right(F.rtrim(F.coalesce(text, F.lit("")), F.lit(BLANKS)), F.lit(1))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), F.unhex(F.md5(same)).alias("digest"), last.alias("last"), text.alias("text"))


def examine(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text): its faults, and the cheapest repair.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not follow each other.
    ``audit`` names the edits in order: D(elete), I(nsert), K(eep), R(ole changed).
    """
    spark = turns.sparkSession
    ship_package(spark)
    kind = turns.schema["conv_id"].dataType
    counts = [pa.field(x, pa.int64()) for x in ("gaps", "blank", "duplicate", "truncated", "illegal")]
    names = ", ".join(f"{x.name} long" for x in counts)

    def facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            schema = pa.schema([pa.field("conv_id", first.schema.types[0]), *counts, pa.field("signature", pa.string())])
            yield from _batches(_facts(_rows(chained(first, batches))), schema)

    def repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("signature", pa.string()), ("cost", pa.int64()), ("audit", pa.string())])
        yield from _batches(audits(row[0] for row in _rows(batches)), schema)

    rows = _ordered(turns).drop("text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest")
    path = fresh_path(spark, "conversation-signatures")
    rows.mapInArrow(facts, f"conv_id {kind.simpleString()}, {names}, signature string").write.parquet(path)
    found = spark.read.parquet(path)
    ends = found.select("signature", F.reverse("signature").alias("back")).distinct()
    ends = ends.repartitionByRange("back").sortWithinPartitions("back").select("signature")
    path = fresh_path(spark, "conversation-audits")
    ends.mapInArrow(repairs, "signature string, cost long, audit string").write.parquet(path)
    return found.join(spark.read.parquet(path), "signature").drop("signature")


def chained(first: pa.RecordBatch, others: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from others


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(conv_id, place, role, text) from each conversation's audit, followed by its turns."""
    for conversation, turns in groupby(rows, key=itemgetter(0)):
        audit, state, place = next(turns)[1] or "", START, 0
        for edit in audit:
            _, _, role, text = (None, None, None, "") if edit == "I" else next(turns)
            if edit == "D":
                continue
            role = role if edit == "K" else NEXT[state]
            state = AFTER[role[0]]
            yield conversation, place, role, text
            place += 1


def repaired(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The turns (conv_id, place, role, text) after the edits that ``found``, made by ``examine``, names.

    A conversation's turns come one after the other, in order.
    """
    ship_package(turns.sparkSession)

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            schema = pa.schema([("conv_id", first.schema.types[0]), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
            yield from _batches(_edited(_rows(chained(first, batches))), schema)

    none = F.lit(None)
    audit = found.select("conv_id", F.lit(0).alias("kind"), none.cast("long").alias("turn"), none.cast("string").alias("role"), none.cast("binary").alias("digest"), "audit", none.cast("string").alias("text"))
    rows = _ordered(turns).select("conv_id", F.lit(1).alias("kind"), "turn", "role", "digest", none.cast("string").alias("audit"), "text").union(audit)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "digest")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.select("conv_id", "audit", "role", "text").mapInArrow(edited, f"conv_id {kind}, place long, role string, text string")


def digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines; ``turns`` are in the order in which ``repaired`` returns them."""

    def lines(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, turns in groupby(rows, key=itemgetter(0)):
            digest = hashlib.sha256()
            for _, place, role, text in turns:
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield conversation, digest.hexdigest()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            yield from _batches(lines(_rows(chained(first, batches))), pa.schema([("conv_id", first.schema.types[0]), ("repaired_sha256", pa.string())]))

    return turns.mapInArrow(hashed, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, repair and digest of the repaired text, for every ``conv_id`` of ``conversations``, also those without turns."""
    spark = turns.sparkSession
    path = fresh_path(spark, "conversation-repairs")
    examine(turns).write.parquet(path)
    found = spark.read.parquet(path)
    hashes = digests(repaired(turns, found)).withColumnRenamed("conv_id", "other")
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    rows = ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").join(hashes, F.col("id").eqNullSafe(F.col("other")), "left")
    numbers = [F.coalesce(x, F.lit(0)).cast("long").alias(x) for x in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    digest = F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    return rows.select(F.col("id").alias("conv_id"), *numbers, F.coalesce("audit", F.lit("")).alias("audit"), digest)
