"""Keep or drop documents by statistics of their text.

Fixed rules drop texts that are too short or mostly repeat themselves. Gradient-boosted trees,
trained on labelled documents, judge the rest. More symbols, repeated lines or repeated words
can only lower a score: the trees are grown so that it is monotonic in these features. For
scoring, all trees are flattened into arrays of nodes, and a whole batch of documents takes
each step down a tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.words import SPACES, pieces, range_hashes, scatter, split_words
from scorewright.workspace import stored

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
SHOUTS = np.isin(np.arange(256), list(b"!?"))
CAPITALS = np.isin(np.arange(256), range(ord("A"), ord("Z") + 1))
DIGITS = np.isin(np.arange(256), range(ord("0"), ord("9") + 1))
#: The first byte of every character but white space.
CHARACTERS = ~SPACES & ((np.arange(256) & 0xC0) != 0x80)
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_shouts", "n_capitals", "n_digits"]
#: A feature and its direction: -1 means that a higher value may never raise the score.
FEATURES = {"words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeat_words": -1,
            "line_length": 0, "shouts": -1, "capitals": 0, "digits": 0}


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """What there is in each text, as arrays named in COUNTS.

    n_symbols: characters of ``#*$%&|<>``; n_dup_lines: lines with a word that equal an earlier
    one; n_repeat_words: words in runs of three that occur twice or more, the first included.
    """
    words = split_words(texts)

    def count(kind: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(kind[words.data], dtype=np.int64)))
        return np.diff(sums[words.offsets])

    lines = np.zeros((len(texts), 2), np.int64)
    for i, text in enumerate(texts):
        full = [line for line in (text.as_py() or "").encode().split(b"\n") if line.strip()]
        lines[i] = len(full), len(full) - len(set(full))
    return {"n_words": np.diff(words.bounds), "word_chars": count(CHARACTERS),
            "n_symbols": count(SYMBOLS), "n_dup_lines": lines[:, 1],
            "n_repeat_words": _repeated_words(words.hashes(), words.bounds), "n_lines": lines[:, 0],
            "n_shouts": count(SHOUTS), "n_capitals": count(CAPITALS), "n_digits": count(DIGITS)}


def _repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    starts = np.flatnonzero(text[2:] == text[:-2])
    runs = scatter(range_hashes(hashes, starts, 3) ^ scatter(text[starts].astype(np.uint64)))
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    covered = np.zeros(len(hashes) + 1, bool)
    for i in range(3):
        covered[starts[times[which] > 1] + i] = True
    return np.diff(np.concatenate(([0], np.cumsum(covered)))[bounds])


def statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, counts...) of every row, from whole texts; a null text has none of anything."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                yield pa.record_batch({"doc_id": piece.column("doc_id"),
                                       **text_counts(piece.column("text"))})

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS))


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """One row per document, one column for each of FEATURES."""
    c = {k: np.asarray(v, float) for k, v in counts.items()}
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    lines = np.maximum(c["n_lines"], 1)
    return np.column_stack([
        np.log1p(c["n_words"]), chars / words, c["n_symbols"] / words, c["n_dup_lines"] / lines,
        c["n_repeat_words"] / words, words / lines, c["n_shouts"] / words, c["n_capitals"] / chars,
        c["n_digits"] / chars])


@dataclass(frozen=True)
class Trees:
    """Boosted trees as arrays over all their nodes. At a node, a row goes to ``left`` if its
    value of ``feature`` is at most ``threshold``, else to the node after that; a leaf leads to
    itself. ``roots`` are the first nodes of the trees."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        at = np.tile(self.roots, (len(x), 1))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            right = x[rows, self.feature[at]] > self.threshold[at]
            at = self.left[at] + right
        return 1 / (1 + np.exp(-self.value[at].sum(1)))


def train_trees(x: np.ndarray, y: np.ndarray, signs: list[int], trees: int = 60, depth: int = 3,
                rate: float = 0.2, bins: int = 64, penalty: float = 1.0, least: int = 10) -> Trees:
    """Boosted trees with logistic loss, monotonic where ``signs`` is not 0.

    A split on such a feature counts only if the two sides' values are in the right order. The
    middle between them then bounds all values below either side, so the order holds for the
    whole tree, and for the sum of all trees.
    """
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.column_stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)])
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    nodes: list[list[float]] = [[0, np.inf, 0, np.log(share / (1 - share))]]  # a leaf: the start
    roots, total = [0], np.full(len(y), nodes[0][3])

    def grow(node: int, rows: np.ndarray, level: int, low: float, high: float) -> None:
        g, h = slope[rows], curve[rows]

        def value(a: np.ndarray | float, b: np.ndarray | float) -> np.ndarray:
            return np.clip(a / (b + penalty), low, high)

        def gain(a, b):
            v = value(a, b)
            return a * v - (b + penalty) * v * v / 2

        nodes[node][3] = float(value(g.sum(), h.sum())) * rate
        best = (1e-6, None)
        for f in range(x.shape[1] if level < depth else 0):
            size = len(edges[f]) + 1
            gs, hs, ns = (np.cumsum(np.bincount(binned[rows, f], w, size))[:-1]
                          for w in (g, h, np.ones(len(rows))))
            rest_g, rest_h = g.sum() - gs, h.sum() - hs
            more = gain(gs, hs) + gain(rest_g, rest_h) - gain(g.sum(), h.sum())
            order = (value(rest_g, rest_h) - value(gs, hs)) * signs[f] >= 0
            more = np.where(order & (ns >= least) & (len(rows) - ns >= least), more, 0)
            if len(more) and more.max() > best[0]:
                cut = int(more.argmax())
                best = more[cut], (f, cut, float(value(gs[cut], hs[cut])
                                                 + value(rest_g[cut], rest_h[cut])) / 2)
        if best[1] is None:
            total[rows] += nodes[node][3]
            return
        f, cut, middle = best[1]
        left = len(nodes)
        nodes[node][:3] = f, edges[f][cut], left
        nodes.extend([[0, np.inf, left, 0.0], [0, np.inf, left + 1, 0.0]])
        below = binned[rows, f] <= cut
        bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)),
                  -1: ((middle, high), (low, middle))}[signs[f]]
        grow(left, rows[below], level + 1, *bounds[0])
        grow(left + 1, rows[~below], level + 1, *bounds[1])

    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        roots.append(len(nodes))
        nodes.append([0, np.inf, len(nodes), 0.0])
        grow(roots[-1], np.arange(len(y)), 0, -np.inf, np.inf)
    feature, threshold, left, value = (np.array(c) for c in zip(*nodes))
    return Trees(np.array(roots), feature.astype(int), threshold, left.astype(int), value, depth)


def judge_documents(docs: DataFrame, labels: DataFrame, sample: int = 50_000,
                    threshold: float = 0.3) -> DataFrame:
    """Decide for every document whether to keep it.

    labels: (doc_id, quality), 1 for good and 0 for bad, nulls ignored. The trees learn from
    ``sample`` labels at most, those with the smallest hash of doc_id, which is also what bounds
    the broadcast; the statistics cover all documents whole. Without labels of both kinds the
    fixed rules decide alone.

    Returns (doc_id, counts..., base_failed, score, kept) for every row. base_failed: fewer than
    50 words, or more than half of them in repeated runs of three. kept: not base_failed, and the
    score, the probability of quality 1, is at least ``threshold``.
    """
    counted = stored(statistics(docs), "quality-rules")
    chosen = (labels.where("quality is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "quality").limit(sample))
    # One row for each id, however often the table repeats it.
    known = (counted.join(F.broadcast(chosen), "doc_id").groupBy("doc_id")
             .agg(F.max(F.struct("quality", *COUNTS)).alias("most"))
             .select("doc_id", "most.*").toPandas().sort_values("doc_id"))
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    if known["quality"].nunique() < 2:
        score: Column = F.lit(1.0)
    else:
        score = _tree_score(train_trees(features({c: known[c].to_numpy() for c in COUNTS}),
                                        known["quality"].to_numpy(float), [*FEATURES.values()]))
    judged = counted.withColumns({"base_failed": base, "score": score})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))


def _tree_score(trees: Trees) -> Column:
    @F.arrow_udf("double")
    def score(*columns: pa.Array) -> pa.Array:
        counts = {c: a.to_numpy(zero_copy_only=False) for c, a in zip(COUNTS, columns)}
        return pa.array(trees.score(features(counts)), pa.float64())

    return score(*COUNTS)
