"""Groups of documents whose sets of word shingles overlap, by a join that loses no pair.

The join indexes combinations of shingles (after Wang et al., "Local Similarity Search for
Unstructured Text", SIGMOD 2016). Of two sets that are similar enough, at most a known number of
shingles of one is absent from the other. Each set therefore lists only the first ones in an order
that all sets share, until one of the entries must be found in the other set's list as well:

* a rare shingle is an entry by itself;
* frequent shingles are divided into classes by their hash, and two of a class make an entry. As
  a class may hold one shared shingle without making an entry, the list extends by one shingle for
  each class.

1. Every set gives its window: the shingles with the smallest hashes, a tenth more than can be
   absent. Sets whose window has too few shingles in common with other windows have no partner.
2. The others list their entries, rarest shingles first, so that passages which many documents
   share come last and seldom make an entry.
3. Within an entry each set is compared with one of them only, the one with the most common
   shingles. In a group of near-copies that is the text which most others were made from, so it
   joins a group of any size with a link for each.
4. Entries whose sets are still in different groups are compared pair by pair. Each set has a
   sketch, the parities of its shingles over some hundred slots. Two sketches differ in no more
   slots than the sets differ in shingles, which rules out nearly all pairs inside the join.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.llm.components import connected_components
from scorewright.llm.words import pieces, range_hashes, scatter, split_words
from scorewright.workspace import stored

#: A-Z read as a-z, byte by byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
#: A window has a tenth of the set more than may be absent, and this many shingles more at least.
SPARE = 4
#: A shingle in more windows than this is frequent.
FREQUENT = 64
#: Sets whose entries a task holds at once.
SETS_AT_ONCE = 500
#: Words of 64 slots in a sketch.
SKETCH = 16
#: Words of 64 slots in a filter of rows, at most. With more rows, more pass it by accident.
FILTER_WORDS = 1 << 20
#: Keeps the hashes of sets apart from those of shingles.
SEED = 0x5851F42D4C957F2D
#: Parts into which the names of a group are copied, so that its documents spread over tasks.
SALTS = 16


def shared_at_least(n: int, percent: int) -> int:
    """How many of a set's ``n`` shingles any similar set must hold."""
    return -(-n * percent // 100)


def spare(n: int, percent: int) -> int:
    """How many shingles of its window a set shares with a similar one of its size or more."""
    return min(shared_at_least(n, percent), max(SPARE, ceil(n / 10)))


def window_size(n: int, percent: int) -> int:
    return n - shared_at_least(n, percent) + spare(n, percent)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, ascending, and where each text's begin.

    A text with fewer words than ``size`` has its whole sequence as one shingle.
    """
    words = split_words(texts, LOWER)
    hashes, counts = words.hashes(), np.diff(words.bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    last = max(0, len(hashes) - size + 1)
    first = np.flatnonzero(text[:last] == text[size - 1:])
    short = np.flatnonzero((counts > 0) & (counts < size))
    shingles = np.concatenate((range_hashes(hashes, first, size),
                               range_hashes(hashes, words.bounds[short], counts[short])))
    text = np.concatenate((text[first], short))
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def set_keys(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each set; 0 for an empty one."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(scatter(shingles ^ np.uint64(SEED)))))
    return scatter(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def summarise(size: int, percent: int):
    """(row, n_shingles, key, window) of each text; a set that the task has seen has no window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for piece in pieces(batch):
                shingles, bounds = shingle_sets(piece.column("text"), size)
                counts, keys = np.diff(bounds), set_keys(shingles, bounds)
                wanted = np.zeros(len(counts), np.int64)
                for i, (key, n) in enumerate(zip(keys.tolist(), counts.tolist())):
                    if n >= SPARE and key not in seen:
                        seen.add(key)
                        wanted[i] = window_size(n, percent)
                place = np.arange(len(shingles)) - np.repeat(bounds[:-1], counts)
                yield pa.record_batch({
                    "doc_id": piece.column("doc_id"), "row": piece.column("row"),
                    "n_shingles": counts.astype(np.int64), "key": keys,
                    "window": _lists(shingles[place < np.repeat(wanted, counts)], wanted)})
    return run


def list_entries(percent: int):
    """(entry, key, n_shingles, common) from sets with the shingles that they share with others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, SETS_AT_ONCE) for b in batches for i in range(0, len(b), SETS_AT_ONCE)):
            entries, owners = [], []
            sizes = batch.column("n_shingles").to_pylist()
            for i, (n, shared) in enumerate(zip(sizes, batch.column("shared"))):
                found = entries_of(n, [(s["rows"], s["shingle"]) for s in shared.as_py()], percent)
                entries += found
                owners += [i] * len(found)
            rows = batch.select(["key", "n_shingles", "common"]).take(pa.array(owners, pa.int64()))
            yield pa.record_batch([pa.array(entries, pa.int64()), *rows.columns],
                                  ["entry", *rows.schema.names])
    return run


def entries_of(n: int, shared: list[tuple[int, int]], percent: int) -> set[int]:
    """The entries of a set of ``n`` shingles.

    shared: (rows, shingle) for each shingle that other sets hold too. Larger sets have more
    classes of frequent shingles. As two similar sets may differ in size, each lists its entries
    for its own size, to the power of two, and for that of the smallest similar set.
    """
    out = set()
    smallest = shared_at_least(n, percent)
    for level in {n.bit_length(), smallest.bit_length()}:
        classes = max(1, (1 << level) // 16)
        found = n - len(shared)  # a shingle that no other set holds is absent from all
        members = defaultdict(list)
        for rows, shingle in sorted(shared):
            if found > n - smallest:
                break
            if rows <= FREQUENT:
                out.add(shingle)
                found += 1
                continue
            alike = members[shingle % classes]
            out.update(_together(shingle, other) for other in alike)
            found += bool(alike)
            alike.append(shingle)
    return out


def _together(a: int, b: int) -> int:
    mixed = (min(a, b) * 0x9E3779B97F4A7C15 + max(a, b)) & 0xFFFFFFFFFFFFFFFF
    return mixed - (mixed >> 63 << 64)


def whole_sets(size: int):
    """(key, n_shingles, shingles, sketch) of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                shingles, bounds = shingle_sets(piece.column("text"), size)
                counts = np.diff(bounds)
                slots = np.zeros((len(counts), SKETCH * 64), np.uint8)
                np.add.at(slots, (np.repeat(np.arange(len(counts)), counts),
                                  (shingles % np.uint64(SKETCH * 64)).astype(np.int64)), 1)
                sketch = np.packbits(slots & 1, axis=1).view(np.int64).ravel()
                yield pa.record_batch({
                    "key": set_keys(shingles, bounds), "n_shingles": counts.astype(np.int64),
                    "shingles": _lists(shingles, counts),
                    "sketch": _lists(sketch, np.full(len(counts), SKETCH))})
    return run


def keep_similar(percent: int):
    """The pairs (a, b) whose sets, given in full, are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = (s.values.to_numpy() for s in (one, other))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _fit(a: Column, b: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar at all."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _near(percent: int) -> Column:
    """Whether the sketches leave it open that two sets, of a and b, are similar."""
    apart = sum((F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i]))
                 for i in range(SKETCH)), F.lit(0))
    return apart * (100 + percent) <= (F.col("n_shingles_a") + F.col("n_shingles_b")) * (100 - percent)


def probably_in(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """The texts whose ``row`` is in ``rows``, and a few others.

    Every row marks one of some slots, eight for each row. The marks are small enough to send to all
    tasks, so most texts that aren't asked for are left out before a join moves them.
    """
    words = min(FILTER_WORDS, rows.count() // 8 + 1)

    def slots(table: DataFrame) -> DataFrame:
        slot = F.pmod(F.xxhash64("row"), F.lit(64 * words))
        return table.withColumn("word", F.shiftright(slot, 6)).withColumn("bit", (slot % 64).cast("int"))

    marks = slots(rows).groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("marks"))
    return (slots(texts).join(F.broadcast(marks), "word").where(F.getbit("marks", "bit") == 1)
            .select(*texts.columns))


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by steps of a Jaccard similarity of ``percent`` / 100 or more.

    docs: (doc_id, text). A document's set holds its distinct shingles of ``size`` words, A-Z
    counting as a-z; a shorter text is one shingle, and one without words, or null, has an empty
    set, which is like no other. Returns (doc_id, n_shingles, component_id) for every row,
    repeated rows included; component_id is the smallest doc_id that can be reached over links,
    the document's own included. Rows without a doc_id link others, but never name a group.

    Shingles count as equal if their 64-bit hashes do.
    """
    job = "shingle-join"
    if not 50 < percent <= 100:
        raise ValueError("percent is over 50 and at most 100")
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("row"))
    known = stored(texts.mapInArrow(
        summarise(size, percent),
        f"doc_id {kind}, row long, n_shingles long, key long, window array<long>"), job)

    # Sets that may have a partner, by what other windows hold too; from one text of each.
    rows = F.count("*").over(Window.partitionBy("shingle")).alias("rows")
    smallest = F.ceil(F.col("n_shingles") * percent / 100)
    least = F.least(F.ceil(smallest * percent / 100), F.greatest(F.lit(SPARE), F.ceil(smallest / 10)))
    suspects = (known.select("key", "n_shingles", F.explode("window").alias("shingle"))
                .select("key", "n_shingles", rows).where("rows > 1")
                .groupBy("key", "n_shingles").count().where(F.col("count") >= least).select("key"))
    chosen = stored(known.join(suspects, "key", "left_semi").groupBy("key")
                    .agg(F.min("row").alias("row")).select("row"), job)
    # Not a semi join, which Spark would move ahead of the filter.
    sets = stored(probably_in(texts.select("row", "text"), chosen)
                  .join(chosen, "row").dropDuplicates(["row"]).select("text").mapInArrow(whole_sets(size), "key long, n_shingles long, "
                                             "shingles array<long>, sketch array<long>"), job)
    shared = (sets.select("key", "n_shingles", F.explode("shingles").alias("shingle"))
              .select("key", "n_shingles", "shingle", rows).where("rows > 1")
              .groupBy("key", "n_shingles").agg(
                  (F.sum("rows") / F.col("n_shingles")).alias("common"),
                  F.collect_list(F.struct("rows", "shingle")).alias("shared")))
    entries = stored(shared.mapInArrow(list_entries(percent), "entry long, key long, "
                                       "n_shingles long, common double"), job)

    def verified(pairs: DataFrame) -> DataFrame:
        # Stored pairs have a known size, so where they are few, Spark moves no set without one.
        pairs = stored(pairs, job)
        paired = sets.join(pairs.select(F.explode(F.array("a", "b")).alias("key")), "key", "left_semi")
        one, other = (paired.select(F.col("key").alias(k), F.col("shingles").alias(f"set_{k}"))
                      for k in ("a", "b"))
        return stored(pairs.join(one, "a").join(other, "b").select("a", "b", "set_a", "set_b")
                      .mapInArrow(keep_similar(percent), "a long, b long"), job)

    centre = F.max(F.struct("common", F.col("key").alias("b"), F.col("n_shingles").alias("size"))
                   ).over(Window.partitionBy("entry"))
    stars = entries.select("key", "n_shingles", centre.alias("centre")).where(
        (F.col("key") != F.col("centre.b")) & _fit(F.col("n_shingles"), F.col("centre.size"), percent))
    links = verified(stars.select(F.col("key").alias("a"), "centre.b").distinct())
    groups = connected_components(links)
    grouped = entries.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn(
        "root", F.coalesce("root", "key"))
    of_entry = Window.partitionBy("entry")
    apart = (grouped.withColumn("low", F.min("root").over(of_entry))
             .withColumn("high", F.max("root").over(of_entry)).where("low <> high")
             .select("entry", "key", "n_shingles", "root").join(sets.select("key", "sketch"), "key"))
    apart = stored(apart, job)
    one, other = (apart.select("entry", *[F.col(c).alias(f"{c}_{k}") for c in
                                          ("key", "n_shingles", "root", "sketch")]) for k in ("a", "b"))
    rest = one.join(other, "entry").where(
        (F.col("key_a") < F.col("key_b")) & (F.col("root_a") != F.col("root_b"))
        & _fit(F.col("n_shingles_a"), F.col("n_shingles_b"), percent) & _near(percent))
    more = verified(rest.select(F.col("key_a").alias("a"), F.col("key_b").alias("b")).distinct())
    roots = connected_components(links.union(more)).withColumnRenamed("node", "key")

    copies = known.where("n_shingles > 0").groupBy("key").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("rows")).join(roots, "key", "left")
    copies = stored(copies.where("rows > 1 or root is not null")
                    .withColumn("root", F.coalesce("root", "key")), job)
    names = copies.groupBy("root").agg(F.min("least").alias("component_id"))
    named = copies.join(names, "root").select(
        "key", "component_id", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = known.select("doc_id", "n_shingles", "key", F.when(F.col("n_shingles") > 0, F.pmod(
        F.xxhash64("doc_id"), F.lit(SALTS))).cast("int").alias("salt"))
    return salted.join(named, ["key", "salt"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
