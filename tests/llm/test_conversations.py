"""Shared prefixes and repairs of small conversations, which are made up for these tests."""

import hashlib

from scorewright.llm import prefix_trie as pt
from scorewright.llm.conversation_repair import repair_conversations
from scorewright.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string"


def talk(spark, *conversations):
    """Each conversation is an id and its turns, a role initial and a text each."""
    names = {"s": "system", "u": "user", "a": "assistant"}
    rows = [(c, i, names.get(t[:1], t[:1]), t[1:], "clash") for c, turns in conversations
            for i, t in enumerate(turns)]
    return spark.createDataFrame(rows, TURNS)


def sha(*ids):
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def test_trie_of_three_conversations(spark):
    turns = talk(spark, (3, ["uhi there", "ayes"]), (5, ["uhi there", "ano no no"]),
                 (9, ["uhi there", "ayes"]))
    ids = spark.createDataFrame([(3,), (5,), (9,), (12,)], "conv_id long")
    got = sorted(map(tuple, prefix_trie(turns, ids).collect()), key=lambda r: (r[1], r[0]))
    assert got == [(3, 0, None, 4, 1, 2, 5, sha(12)), (3, 1, 3, 3, 2, 2, 5, sha()),
                   (3, 2, 3, 2, 0, 1, 1, sha(3, 9)), (5, 2, 3, 1, 0, 1, 0, sha(5))]


def test_trie_in_many_passes(spark, monkeypatch):
    """The result doesn't depend on how many conversations a task or the last pass takes."""
    turns = talk(spark, *[(i, ["uhello", f"a{i % 7}", f"u{i % 3}", "abye"][:1 + i % 4]) for i in range(300)])
    once = sorted(map(tuple, prefix_trie(turns).collect()), key=str)
    monkeypatch.setattr(pt, "LAST_PASS", 6)
    monkeypatch.setattr(pt, "IDS_AT_ONCE", 3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "8")
    try:
        assert sorted(map(tuple, prefix_trie(turns).collect()), key=str) == once
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_conversations(spark):
    assert prefix_trie(talk(spark)).isEmpty() and repair_conversations(talk(spark)).isEmpty()


def test_repairs(spark):
    given = {1: ["uHi.", "aYes."], 2: ["uHi."], 3: ["aYes."], 4: ["uHi.", "u ", "aWell"],
             5: ["sBe kind.", "uHi.", "uHi.", "aYes."], 6: ["uHi.", "uSo?", "aYes."], 7: ["xHm."]}
    turns = talk(spark, *given.items())
    nameless = spark.createDataFrame([(None, 1, "user", "Hi.", ""), (8, None, None, None, "")], TURNS)
    ids = spark.createDataFrame([(i,) for i in range(1, 10)], "conv_id long")
    got = {r.conv_id: r for r in repair_conversations(turns.union(nameless), ids).collect()}
    assert {c: (r.audit, r.cost) for c, r in got.items()} == {
        1: ("KK", 0), 2: ("KI", 3), 3: ("IK", 3), 4: ("KDK", 7), 5: ("KKDK", 4), 6: ("KIKK", 3),
        7: ("D", 4), 8: ("D", 4), 9: ("", 0)}
    assert [tuple(t) for t in got[6]["turns"]] == [
        ("user", "Hi."), ("assistant", ""), ("user", "So?"), ("assistant", "Yes.")]
    assert (got[4].blank, got[4].truncated, got[5].duplicate, got[6].illegal) == (1, 1, 1, 1)
