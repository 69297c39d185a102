"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Finding all such pairs follows the general pigeonhole principle (Qin et al., "GPH:
Similarity Search in Hamming Space", ICDE 2018). The 64 bits are divided into parts, each
with its own threshold t >= -1, where the sum of (t + 1) is one more than the allowed
distance. Two fingerprints within that distance then differ by at most t bits in one of
the parts at least, so probing each part for neighbours within t bits finds every pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.components import connected_components
from scorewright.workspace import stored

BITS = 64
#: Shingles whose bits are counted at once, so that memory doesn't follow a text's length.
SHINGLES = 1 << 16


def fingerprint(text: str | None, size: int, seed: int = 42) -> int:
    """The SimHash of a text's word shingles, as an unsigned integer.

    A-Z count as a-z. A bit is 1 if more than half of the shingles have it in their
    XXH64. A text with fewer words than ``size`` is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(islice(words, i, None) for i in range(size))) if len(words) > size \
        else iter([words])
    ones, total = np.zeros(BITS, np.int64), 0
    while digests := b"".join(xxhash.xxh64_digest(b" ".join(s), seed)
                              for s in islice(shingles, SHINGLES)):
        rows = np.frombuffer(digests, np.uint8).reshape(-1, BITS // 8)
        ones += np.unpackbits(rows, axis=1).sum(0, dtype=np.int64)
        total += len(rows)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint) of every row; the 64 bits are held in a signed long."""
    kind = docs.schema["doc_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")],
                              np.uint64)
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "fingerprint": pa.array(prints.view(np.int64))})

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind.simpleString()}, fingerprint long")


def bits_together(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have bits i and j both set, over all rows.

    A last row and column of ones hold the count of each bit and of all rows. Each task
    sends its sums once, so what reaches the driver doesn't grow with the table.
    """
    side = BITS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((side, side))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(">i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, BITS // 8), axis=1)
            bits = np.pad(bits, ((0, 0), (0, 1)), constant_values=1).astype(np.float64)
            total += bits.T @ bits
        yield pa.record_batch({"cell": np.arange(side * side), "n": total.ravel().astype(np.int64)})

    out = np.zeros(side * side, np.int64)
    for cell, n in (prints.select("fingerprint").mapInArrow(run, "cell long, n long")
                    .groupBy("cell").agg(F.sum("n")).collect()):
        out[cell] = n
    return out.reshape(side, side)


def correlated_parts(together: np.ndarray, parts: int) -> list[list[int]]:
    """Divide the bits into parts of nearly equal width, putting correlated bits together.

    Correlated bits in one part leave more independent bits, and so rarer keys, to the others.
    """
    n = max(1, together[-1, -1])
    p = together[:-1, -1] / n
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    r = np.abs(together[:-1, :-1] / n - np.outer(p, p)) / np.outer(spread, spread)
    np.fill_diagonal(r, 0)
    free, out = list(range(len(p))), []
    for left in range(parts, 0, -1):
        part = [free.pop(int(np.argmax(r[np.ix_(free, free)].sum(0))))]
        while len(part) < (len(free) + len(part)) // left:
            part.append(free.pop(int(np.argmax(r[np.ix_(part, free)].mean(0)))))
        out.append(sorted(part))
    return out


def allocate_thresholds(parts: Sequence[Sequence[int]], together: np.ndarray, max_bits: int
                        ) -> list[int]:
    """The threshold of each part that makes the least work, by dynamic programming.

    The work of a part is the number of keys to probe plus the estimated number of
    candidate pairs, taken from how often each bit is set. -1 leaves a part unprobed.
    """
    n = int(together[-1, -1])
    ones = together[:-1, -1] / max(1, n)
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in parts:
        chance = np.array([1.0])  # of each number of differing bits in the part
        for p in ones[list(part)]:
            differ = 2 * p * (1 - p)
            chance = np.convolve(chance, [1 - differ, differ])
        keys = np.cumsum([_choose(len(part), t) for t in range(max_bits + 1)])
        work = [0.0, *(n * keys + n * n / 2 * np.cumsum(chance[:max_bits + 1])[:len(keys)])] \
            if len(part) >= max_bits else [0.0]
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t, more in enumerate(work, -1):
                total = spent + t + 1
                if total <= max_bits + 1 and (total not in step or cost + more < step[total][0]):
                    step[total] = cost + more, [*chosen, t]
        best = step
    return best[max_bits + 1][1]


def _choose(n: int, k: int) -> float:
    return float(np.prod([(n - i) / (i + 1) for i in range(k)]))


def near_pairs(prints: DataFrame, max_bits: int, parts: int = 2) -> DataFrame:
    """All pairs (a, b), a < b, of distinct fingerprints that differ in 1 to ``max_bits`` bits.

    prints: a column ``fingerprint`` of distinct values. With two parts, keys of about 32
    bits keep chance candidates rare in tables of billions of fingerprints.
    """
    together = bits_together(prints)
    divided = correlated_parts(together, parts)
    index, probes = [], []
    value = F.col("fingerprint")
    for i, (part, t) in enumerate(zip(divided, allocate_thresholds(divided, together, max_bits))):
        if t >= 0:
            own, near = _keys(value, part, t)
            index.append(F.struct(F.lit(i).alias("part"), own.alias("key")))
            probes.append(F.arrays_zip(F.array_repeat(F.lit(i), F.size(near)).alias("part"),
                                       near.alias("key")))
    held = prints.select(value.alias("a"), F.inline(F.array(*index)))
    asked = prints.select(value.alias("b"), F.inline(F.flatten(F.array(*probes))))
    return (asked.join(held, ["part", "key"])
            .where((F.col("a") != F.col("b"))
                   & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _keys(value: Column, part: Sequence[int], t: int) -> tuple[Column, Column]:
    """A fingerprint's own key in a part, and the array of keys within ``t`` bits to probe.

    Of two different keys only the lower one probes for the other.
    """
    bit = {b: 1 << (BITS - 1 - b) for b in part}
    own = value.bitwiseAND(F.lit(_signed(sum(bit.values()))))
    flips = F.array(*[F.lit(_signed(sum(bit[b] for b in flip)))
                      for k in range(t + 1) for flip in combinations(part, k)])
    return own, F.filter(F.transform(flips, lambda m: own.bitwiseXOR(m)), lambda k: k >= own)


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of ``max_bits`` bits at most.

    Returns (doc_id, fingerprint, component_id) for every row, repeated rows included.
    component_id is the smallest doc_id that is reachable over such links. Documents
    without words have fingerprint 0 and link like any other. Rows with a null doc_id get
    their component, but never name it unless it has no other document.

    Only distinct fingerprints are compared, so exact copies cost nothing more, and links
    are kept as a table: no list of documents of a group is ever built.
    """
    prints = stored(fingerprints(docs, shingle), "simhash")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "simhash")
    roots = connected_components(near_pairs(distinct.select("fingerprint"), max_bits))
    groups = stored(distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint",
                                  "left")
                    .withColumn("root", F.coalesce("root", "fingerprint")), "simhash")
    names = groups.groupBy("root").agg(F.min("least").alias("component_id"))
    named = stored(groups.join(names, "root").select("fingerprint", "component_id"), "simhash")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest doc_id.

    All columns stay. Of rows equal in doc_id and text one is kept, and rows without a doc_id
    all are, since nothing tells them apart.
    """
    kept = near_duplicates(docs, shingle, max_bits).where("doc_id = component_id").select("doc_id")
    named = docs.join(kept.distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.select(docs.columns).union(docs.where("doc_id is null"))
