"""The trie of conversation prefixes: which openings conversations share, and what sharing saves.

Truncation peeling. Nodes are finished from the deepest level up: at each depth the
conversations that end there join the nodes that survive from below, each node is written
with its totals, then its last turn is stripped and it is merged into its parent. No prefix is
listed before it is needed, so the work follows the number of nodes.

Conversations are first sorted by their turns over many tasks. A task peels its own run and
finishes all nodes but those on its first and last conversation, which the runs beside it may
share. These two go on to the next pass, so that a few passes finish the whole trie, and an
opening that most conversations share is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.workspace import stored

WORD = r"[^\x20\x09-\x0D]+"
#: So few conversations are left to the last pass, which has one task.
LAST_PASS = 10_000
#: Conversation ids whose text is joined before it is hashed with the rest of its node.
IDS_AT_ONCE = 1 << 16

TOTALS = ["conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
MARK = pa.struct([("depth", pa.int32()), *[(c, pa.int64()) for c in TOTALS]])
TURN = pa.struct([("turn", pa.string()), ("words", pa.int32())])
PEELED = pa.schema([("node", pa.string()), ("parent", pa.string()), ("depth", pa.int32()),
                    *[(c, pa.int64()) for c in TOTALS],
                    ("path", pa.list_(TURN)), ("marks", pa.list_(MARK))])
PEELED_SQL = ("node string, parent string, depth int, conv_id long, n_convs long, n_children long, "
              "n_leaves long, saved_tokens long, path array<struct<turn:string,words:int>>, "
              "marks array<struct<depth:int,conv_id:long,n_convs:long,n_children:long,"
              "n_leaves:long,saved_tokens:long>>")


class Node:
    """One prefix, with the totals of what has been merged into it so far."""

    __slots__ = ("name", "parent", "words", *TOTALS)

    def __init__(self, name: str, parent: Node | None, words: int):
        self.name, self.parent, self.words = name, parent, words
        self.conv_id = None
        self.n_convs = self.n_children = self.n_leaves = self.saved_tokens = 0

    def add(self, conv_id: int | None, n_convs: int, n_children: int, n_leaves: int, saved: int):
        if conv_id is not None and (self.conv_id is None or conv_id < self.conv_id):
            self.conv_id = conv_id
        self.n_convs += n_convs
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved_tokens += saved

    def finish(self) -> None:
        self.n_leaves = self.n_leaves if self.n_children else 1
        self.saved_tokens += (self.n_convs - 1) * self.words
        if self.parent is not None:
            self.parent.add(self.conv_id, self.n_convs, 1, self.n_leaves, self.saved_tokens)

    def totals(self) -> dict:
        return {c: getattr(self, c) for c in TOTALS}


def peel(run: Iterable[dict], last: bool) -> Iterator[dict]:
    """Finish the nodes of conversations sorted by ``path``; hand on those that others may share.

    Each item has a path and the totals known at some of its depths. With ``last``, there are no
    others, and every node is finished.
    """
    root = Node(hashlib.md5().hexdigest(), None, 0)
    levels, trail, texts = [[root]], [root], [hashlib.md5()]
    first, before = None, []
    for item in run:
        path = item["path"]
        same = 0
        while same < min(len(path), len(before)) and path[same]["turn"] == before[same]["turn"]:
            same += 1
        del trail[same + 1:], texts[same + 1:]
        for turn in path[same:]:
            text = texts[-1].copy()
            text.update(turn["turn"].encode())
            node = Node(text.hexdigest(), trail[-1], turn["words"])
            trail.append(node)
            texts.append(text)
            if len(levels) < len(trail):
                levels.append([])
            levels[len(trail) - 1].append(node)
        for mark in item["marks"]:
            trail[mark["depth"]].add(*(mark[c] for c in TOTALS))
        before, first = path, first or (path, list(trail))
    if first is None:
        return
    shared = set() if last else {*first[1], *trail}
    for depth in range(len(levels) - 1, -1, -1):
        for node in levels[depth]:
            if node not in shared:
                node.finish()
                yield {"node": node.name, "parent": node.parent and node.parent.name,
                       "depth": depth, **node.totals()}
    if not last:
        own = [(d, n) for d, n in enumerate(first[1]) if d >= len(trail) or trail[d] is not n]
        for path, nodes in ((first[0], own), (before, list(enumerate(trail)))):
            if nodes:
                yield {"path": path, "marks": [{"depth": d, **n.totals()} for d, n in nodes]}


def _peel(last: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = [(r for b in batches for r in b.to_pylist())] if last \
            else (b.to_pylist() for b in batches)
        for items in runs:
            yield pa.RecordBatch.from_pylist(list(peel(items, last)), PEELED)
    return run


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, path, node): the turns of each conversation in order, and the node it ends at."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct(
            F.col("turn").isNotNull().alias("given"), F.col("turn").alias("at"),
            F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("turn"),
            F.regexp_count(text, F.lit(WORD)).cast("int").alias("words")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    path = F.transform(F.array_sort("turns"), lambda t: F.struct(t["turn"].alias("turn"),
                                                                 t["words"].alias("words")))
    return (rows.groupBy("conv_id").agg(F.collect_list("turn").alias("turns"))
            .select("conv_id", path.alias("path"))
            .withColumn("node", F.md5(F.array_join("path.turn", ""))))


def digest_ids(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of each node's ids in ascending order, joined by commas.

    Ids are first joined to long texts by many tasks, so that the one which hashes a node that
    a third of all conversations end at reads few rows.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids, out = None, [], []
        for batch in batches:
            for name, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
                if name != node or len(ids) == IDS_AT_ONCE:
                    if ids:
                        out.append((node, ids[0], ",".join(map(str, ids))))
                    node, ids = name, []
                ids.append(conv_id)
            yield _table(out, ["node", "first", "ids"])
            out = []
        if ids:
            yield _table([(node, ids[0], ",".join(map(str, ids)))], ["node", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, text, out = None, None, []
        for batch in batches:
            for name, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if name == node:
                    text.update(b",")
                else:
                    if node is not None:
                        out.append((node, text.hexdigest()))
                    node, text = name, hashlib.sha256()
                text.update(ids.encode())
            yield _table(out, ["node", "ends_sha256"])
            out = []
        if node is not None:
            yield _table([(node, text.hexdigest())], ["node", "ends_sha256"])

    pieces = (ends.select("node", "conv_id").repartitionByRange("node", "conv_id")
              .sortWithinPartitions("node", "conv_id")
              .mapInArrow(join, "node string, first long, ids string"))
    return (pieces.repartition("node").sortWithinPartitions("node", "first")
            .mapInArrow(digest, "node string, ends_sha256 string"))


def _table(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    types = {"first": pa.int64()}
    return pa.record_batch([pa.array(c, types.get(n, pa.string())) for n, c in zip(names, columns)],
                           names)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations, as a node of a trie.

    turns: (conv_id, turn, role, text). Turns are ordered by ``turn``, null first, and turns of
    one number by their content; a null role or text is empty, rows without a conv_id are left
    out, and repeated rows are turns of their own. ``conversations`` (conv_id) may name
    conversations without turns, which end at the root. A conversation's turns are held in
    memory as hashes, its texts never are.

    Returns a row per node; a conversation is a member of all nodes on its way:

    * conv_id, the smallest member; depth, 0 for the root; parent_conv_id, null for the root;
    * n_convs, n_children, and n_leaves, the childless nodes at or below it;
    * saved_tokens: the words that needn't be read again if each node at or below it is read
      once for all of its members;
    * ends_sha256: the digest of the members that end here, ascending and joined by commas.

    Without conversations there are no nodes.
    """
    job = "prefix-trie"
    paths = stored(conversation_paths(turns, conversations), job)
    end = F.struct(F.size("path").alias("depth"), "conv_id", "n_convs",
                   *[F.lit(0).cast("long").alias(c) for c in TOTALS[2:]])
    items = (paths.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                       F.any_value("path").alias("path"))
             .select("path", F.array(end).alias("marks")))
    nodes, left = None, LAST_PASS + 1
    while True:
        last = left <= LAST_PASS
        ranged = items.repartition(1) if last else items.repartitionByRange("path")
        peeled = stored(ranged.sortWithinPartitions("path").mapInArrow(_peel(last), PEELED_SQL), job)
        done = peeled.where("node is not null").drop("path", "marks")
        nodes = done if nodes is None else nodes.union(done)
        if last:
            break
        items = peeled.where("node is null").select("path", "marks")
        left = items.count()
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, "parent", "left").join(digest_ids(paths), "node", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id",
                    *TOTALS[1:], F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))
                    .alias("ends_sha256")))
