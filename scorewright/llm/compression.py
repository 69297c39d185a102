"""Text quality by compression: good text shrinks more with a dictionary of good text.

One zstandard dictionary is trained from labelled good texts and one from bad ones. A text
is compressed with both, and the difference of the two sizes, divided by their sum, tells
which kind it resembles. A logistic fit on labelled texts that no dictionary has seen turns
it into a probability.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.workspace import stored

#: Texts are compressed in blocks of this many bytes, so that the dictionary counts throughout
#: a long text, which would otherwise become its own dictionary.
BLOCK = 512
LEVEL = 3
NO_DICTIONARY = b" " * 8


@dataclass(frozen=True)
class CompressionModel:
    """Dictionaries of bad and good text, and the calibration of what they say."""

    bad: bytes
    good: bytes
    mean: tuple[float, ...]
    spread: tuple[float, ...]
    weights: tuple[float, ...]

    def score(self, features: np.ndarray) -> np.ndarray:
        z = (features - self.mean) / self.spread
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + z @ self.weights[1:], -30, 30)))


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    held = zstandard.ZstdCompressionDict(dictionary)
    held.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=held, write_content_size=False,
                                    write_checksum=False, write_dict_id=False)


def _blocks(text: bytes) -> list[bytes]:
    return [text[i:i + BLOCK] for i in range(0, max(1, len(text)), BLOCK)]


def size_features(text: bytes, bad: bytes, good: bytes) -> tuple[float, ...]:
    """The normalised difference of the two compressed sizes, the better of the two as a
    logarithm of the share of the text's own size, and their squares and product."""
    blocks = _blocks(text)
    with_bad, with_good = (sum(len(_compressor(d).compress(b)) for b in blocks)
                           for d in (bad, good))
    difference = (with_bad - with_good) / (with_bad + with_good)
    ratio = float(np.log(min(with_bad, with_good) / max(1, len(text))))
    return difference, ratio, ratio * ratio, difference * ratio, difference * difference


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression on standardised features, the constant first."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty * len(x) * np.eye(len(w))
        w -= np.linalg.solve(curve, x.T @ (p - y) + penalty * len(x) * w)
    return w


def drawn_blocks(text: bytes, most: int) -> list[bytes]:
    """At most ``most`` blocks from anywhere in a text, those with the smallest checksums."""
    return sorted(_blocks(text), key=zlib.crc32)[:most]


def fit(docs: DataFrame, labels: DataFrame, sample: int = 6000, blocks: int = 40,
        dictionary: int = 1 << 16) -> CompressionModel:
    """Fit the dictionaries and the calibration.

    docs: doc_id, text. labels: (doc_id, label) with label 1 for good text and 0 for bad; null
    labels are left out. At most ``sample`` labels are used, those with the smallest hash of
    doc_id. Half of their texts train the dictionaries, with ``blocks`` blocks from all over each;
    the others calibrate, whole. Where either half lacks a label, or there are no labels or
    documents, every text gets one score: the share of good texts, or one half without any.
    """
    chosen = (labels.where("label is not null").select("doc_id", F.col("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "label").limit(sample))
    # Bounded by ``sample``, so the other texts can stay where they are. One row for each id,
    # however often the table repeats it.
    rows = stored(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                  .join(F.broadcast(chosen), "doc_id")
                  .groupBy("doc_id").agg(F.max(F.struct("label", "text")).alias("most"))
                  .select("most.*", F.xxhash64("doc_id").alias("order"),
                          F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)).alias("half")),
                  "compression")
    counts = {(r["half"], r["label"]): r["count"] for r in rows.groupBy("half", "label").count().collect()}
    if len(counts) < 4:
        rate = (sum(n for (_, k), n in counts.items() if k == 1) + 1) / (sum(counts.values()) + 2)
        return CompressionModel(NO_DICTIONARY, NO_DICTIONARY, (0.0,) * 5, (1.0,) * 5,
                                (float(np.log(rate / (1 - rate))), *(0.0,) * 5))

    @F.arrow_udf("array<binary>")
    def draw(texts: pa.Array) -> pa.Array:
        return pa.array([drawn_blocks(t.as_py().encode(), blocks) for t in texts], pa.list_(pa.binary()))

    drawn = rows.where("half = 0").select("label", "order", draw("text").alias("blocks")).collect()
    drawn.sort(key=lambda r: (r["order"], r["blocks"]))
    bad, good = (_train([bytes(b) for r in drawn if r["label"] == kind for b in r["blocks"]], dictionary)
                 for kind in (0, 1))

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([size_features(t.as_py().encode(), bad, good) for t in texts],
                        pa.list_(pa.float64()))

    seen = rows.where("half = 1").select("label", "order", measure("text").alias("features")).collect()
    seen.sort(key=lambda r: (r["order"], r["features"]))
    x, y = np.array([r["features"] for r in seen]), np.array([r["label"] for r in seen])
    mean, spread = x.mean(0), x.std(0) + 1e-9
    weights = fit_logistic((x - mean) / spread, y)
    return CompressionModel(bad, good, tuple(mean), tuple(spread), tuple(weights))


def _train(blocks: Sequence[bytes], size: int) -> bytes:
    """A trained dictionary, or the blocks' own bytes where they are too few to train one."""
    try:
        return zstandard.train_dictionary(size, blocks).as_bytes()
    except zstandard.ZstdError:
        return (b"".join(blocks)[-size:]).ljust(8, b" ")


def quality_score(text: str | Column, model: CompressionModel) -> Column:
    """The probability, from 0 to 1, that a text is good; null and empty texts get one too."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        features = [size_features((t.as_py() or "").encode(), model.bad, model.good)
                    for t in texts]
        return pa.array(model.score(np.array(features).reshape(-1, 5)), pa.float64())

    return score(text)
