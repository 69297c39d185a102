"""Groups of similar documents against a comparison of all pairs."""

import random

import numpy as np
import pytest

from scorewright.llm.shingle_join import similar_groups


def shingles(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if len(words) < size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + size]) for i in range(len(words) - size + 1))


def plain_groups(rows, size, percent):
    sets = [shingles(text, size) for _, text in rows]
    group = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= percent * len(x | y) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc, _), g in zip(rows, group):
        least[g] = min(doc, least.get(g, doc))
    return sorted((doc, len(s), least[g]) for (doc, _), s, g in zip(rows, sets, group))


@pytest.mark.parametrize("size, percent", [(5, 80), (2, 60)])
def test_groups_equal_all_pairs(spark, size, percent):
    """Families of near-copies, a passage that many texts share, and odd rows."""
    rng = random.Random(11)
    def words(n):
        return [f"w{rng.randrange(3000)}" for _ in range(n)]
    common, texts = words(40), []
    for n in (6, 9, 30, 60, 200):
        base = words(n)
        for _ in range(30):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + n // 12)):
                copy[rng.randrange(n)] = f"x{rng.randrange(9000)}"
            texts.append(" ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    texts += [" ".join(words(30) + common + words(30)) for _ in range(90)]
    texts += [None, "", " ", "one", "ONE", "one two", "a a a a a a", "a a a a a a a", "é b c d e f"] * 2
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, key int")
    got = sorted(map(tuple, similar_groups(docs.repartition(5), size, percent).collect()))
    assert got == plain_groups(rows, size, percent)


def test_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert similar_groups(none).isEmpty()
    text = " ".join(map(str, np.arange(50)))
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (None, "alone")],
                                 "doc_id long, text string")
    assert sorted(map(tuple, similar_groups(docs).collect()), key=str) == [
        (4, 46, 4), (4, 46, 4), (None, 1, None), (None, 46, 4)]


def test_texts_without_a_partner_stay_where_they_are(spark):
    """Long texts, of which only two are alike: far less is shuffled than they take."""
    def shuffled():
        executors = spark.sparkContext._jsc.sc().statusStore().executorList(False)
        return sum(executors.apply(i).totalShuffleWrite() for i in range(executors.size()))

    rng = random.Random(3)
    texts = [" ".join(f"{rng.getrandbits(240):060x}" for _ in range(600)) for _ in range(150)]
    texts.append(texts[0] + " more")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4).persist()
    docs.count()
    before, usual = shuffled(), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were many more texts
    try:
        groups = {r.doc_id: r.component_id for r in similar_groups(docs).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
        docs.unpersist()
    assert groups == {i: i % 150 for i in range(151)}
    assert shuffled() - before < sum(map(len, texts)) / 4
