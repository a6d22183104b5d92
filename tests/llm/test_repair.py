"""Conversation repair against a search of all edit sequences; the turns are made up for the tests."""

import hashlib
import heapq
import random
import re

from tabulon.llm.repair import audits, examine, repair_report, repaired


def cheapest(signs):
    """(cost, edits) of the first goal that a best-first search over all edit strings meets."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(signs) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if not re.fullmatch("s?(ua)*u?", roles) or len(edits) > len(signs) + 3:
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 5, edits + "I", at, roles + role))
        if at < len(signs):
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, roles))
            if signs[at] != "-":
                more = 5 * signs[at].isupper()
                heapq.heappush(heap, (cost + more, edits + "K", at + 1, roles + signs[at].lower()))
                for role in "ua":
                    heapq.heappush(heap, (cost + 1 + more, edits + "R", at + 1, roles + role))


def test_edits_are_the_cheapest_and_first_of_all():
    draw = random.Random(4)
    signs = {"".join(draw.choice("suaoSUAO-uaua") for _ in range(draw.randint(0, 5))) for _ in range(150)} | {""}
    for signature, cost, edits in audits(sorted(signs, key=lambda x: x[::-1])):
        assert (cost, edits) == cheapest(signature), signature


TURNS = [
    (1, 0, "system", "Be kind."),
    (1, 1, "user", "Hello?"),
    (1, 4, "assistant", "Good day."),
    (1, 4, "assistant", "Good day."),
    (2, None, "user", "What"),
    (2, 3, "assistant", None),
    (3, 1, "assistant", "I am here. \n"),
    (3, 2, None, "Who?"),
    (None, 7, "tool", " "),
]


def test_report_counts_faults_and_hashes_the_repaired_turns(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    ids = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,), (None,)], "conv_id long")
    rows = {x.conv_id: tuple(x)[1:] for x in repair_report(turns, ids).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert rows == {
        1: (2, 0, 1, 0, 1, 2, "KKKD", digest("system:Be kind.", "user:Hello?", "assistant:Good day.")),
        2: (0, 1, 0, 1, 0, 4, "DD", digest()),
        3: (0, 0, 0, 0, 1, 2, "RR", digest("user:I am here. \n", "assistant:Who?")),
        4: (0, 0, 0, 0, 0, 0, "", digest()),
        None: (0, 1, 0, 0, 0, 2, "D", digest()),
    }


def test_repaired_turns_and_empty_tables(spark):
    schema = "conv_id string, turn int, role string, text string, audit int"
    turns = spark.createDataFrame([("x", 2, "user", "Yes.", 1), ("x", 3, "user", "No.", 1), ("x", 4, "user", "Why?", 1)], schema)
    out = repaired(turns, examine(turns)).collect()
    assert [tuple(x) for x in out] == [("x", 0, "user", "No."), ("x", 1, "assistant", "Why?")]
    none = turns.limit(0)
    assert repair_report(none, none).collect() == []
