"""Passages that occur more than once in a corpus: find every one and cut it out.

Seed and extend, without pairing documents. Winnowing (Schleimer et al., 2003) picks an
anchor in every window of words: the short run of words with the smallest hash. Equal
windows have equal anchors, so only occurrences of one anchor need to be compared.

1. Each anchor is listed with a hash of its context: all the words of the windows that it
   stands for. Sorted by anchor and context, equal contexts are neighbours, and all of
   their windows are repeats. Neighbours suffice, so a passage that a third of the corpus
   shares is spread over many tasks.
2. Where occurrences of an anchor have different contexts, a repeat may end inside of them.
   There the match is extended word by word: the windows are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.words import pieces, range_hashes, scatter, split_words
from scorewright.workspace import stored

#: Words of an anchor.
GRAM = 8


def smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` values, the place of the smallest; the first one of equals."""
    place, done = np.arange(len(values)), 1
    while done < width:
        step = min(done, width - done)
        left, right = place[:-step], place[step:]
        place = np.where(values[right] < values[left], right, left)
        done += step
    return place


def find_anchors(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """The anchors of some texts: (anchor, context, key, first, last).

    ``first`` and ``last`` are the first words of the first and last window that the anchor
    stands for, counted from the start of the text.
    """
    words = split_words(batch.column("text"))
    hashes, n = words.hashes(), len(words.first)
    if n < length:
        starts = np.zeros(0, np.int64)
        text = anchor = starts
    else:
        text = np.repeat(np.arange(len(batch)), np.diff(words.bounds))
        grams = range_hashes(hashes, np.arange(n - GRAM + 1), GRAM)
        starts = np.flatnonzero(text[:n - length + 1] == text[length - 1:])
        anchor = smallest_in_window(grams, length - GRAM + 1)[starts]
        text = text[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(starts))[:len(begin)] - 1
    first, last, at, text = starts[begin], starts[end], anchor[begin], text[begin]
    if len(begin):
        context = range_hashes(hashes, first, last - first + length)
        context = scatter(context ^ scatter(((at - first) * 2 * length + last - first)
                                            .astype(np.uint64)))
        gram = grams[at]
    else:
        context = gram = np.zeros(0, np.uint64)
    origin = words.bounds[text]
    return pa.record_batch({
        "anchor": gram.view(np.int64), "context": context.view(np.int64),
        "key": batch.column("key").take(pa.array(text)),
        "first": (first - origin).astype(np.int32), "last": (last - origin).astype(np.int32)})


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell from sorted anchors which ones have an equal, and which may match in part.

    ``whole``: a neighbour has the same anchor and context. ``part``: a neighbour has the
    same anchor in another context, or is out of sight at an end of the sorted range.
    """
    before, held = None, None
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([held, batch] if held is not None else [batch])
        yield from _judged(table, before, None, slice(0, len(table) - 1))
        if len(table) > 1:
            before = tuple(table[c][len(table) - 2].as_py() for c in ("anchor", "context"))
        held = table.slice(len(table) - 1).combine_chunks().to_batches()[0]
    if held is not None:
        yield from _judged(pa.Table.from_batches([held]), before, None, slice(0, 1))


def _judged(rows: pa.Table, before: tuple | None, after: tuple | None, which: slice
            ) -> Iterator[pa.RecordBatch]:
    anchor, context = (rows[c].to_numpy() for c in ("anchor", "context"))
    same_anchor, same = anchor[1:] == anchor[:-1], context[1:] == context[:-1]

    def side(known: tuple | None, i: int) -> tuple[list[bool], list[bool]]:
        if known is None:
            return [False], [True]
        alike = known[0] == anchor[i]
        return [alike and known[1] == context[i]], [alike and known[1] != context[i]]

    equal, differ = same_anchor & same, same_anchor & ~same
    left, right = side(before, 0), side(after, -1)
    whole = np.concatenate((left[0], equal)) | np.concatenate((equal, right[0]))
    part = np.concatenate((left[1], differ)) | np.concatenate((differ, right[1]))
    keep = np.zeros(len(rows), bool)
    keep[which] = (whole | part)[which]
    out = rows.select(["key", "first", "last"]).append_column("whole", pa.array(whole)) \
        .append_column("part", pa.array(part)).filter(pa.array(keep))
    yield from out.combine_chunks().to_batches()


def hash_windows(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Every window of the anchors in ``marks``: (window, key, first, whole)."""
    words = split_words(batch.column("text"))
    marks = batch.column("marks")
    flat = marks.flatten()
    text = np.repeat(np.arange(len(batch)), marks.value_lengths().to_numpy(zero_copy_only=False))
    first, last, whole = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(3))
    count = last - first + 1
    text, whole = np.repeat(text, count), np.repeat(whole, count)
    first = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    hashes = range_hashes(words.hashes(), words.bounds[text] + first, length)
    return pa.record_batch({"window": hashes.view(np.int64),
                            "key": batch.column("key").take(pa.array(text)),
                            "first": first.astype(np.int32), "whole": whole})


def cut_words(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Take the words of the windows in ``marks`` out of each text."""
    counts, removed, texts = [], [], []
    for text, marks in zip(batch.column("text"), batch.column("marks")):
        words = (text.as_py() or "").encode().split()
        ranges: list[dict] = []
        for mark in sorted(marks.as_py() or (), key=lambda m: m["first"]):
            end = mark["last"] + length
            if ranges and mark["first"] <= ranges[-1]["end"]:
                ranges[-1]["end"] = max(ranges[-1]["end"], end)
            else:
                ranges.append({"start": mark["first"], "end": end})
        if ranges:
            keep = np.ones(len(words), bool)
            for r in ranges:
                keep[r["start"]:r["end"]] = False
            texts.append(b" ".join(compress(words, keep.tolist())).decode())
        else:
            texts.append(b" ".join(words).decode())
        counts.append(len(words))
        removed.append(ranges)
    return pa.record_batch({
        "doc_id": batch.column("doc_id"), "n_words": pa.array(counts, pa.int64()),
        "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int32()),
                                                         ("end", pa.int32())]))),
        "text": pa.array(texts, pa.string())})


def _by_piece(function, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                yield function(piece, length)
    return run


def remove_repeats(docs: DataFrame, length: int = 35) -> DataFrame:
    """Remove every word of a passage of ``length`` or more words that occurs more than once.

    A word goes if it is in a window of ``length`` words whose sequence also starts anywhere
    else in the corpus, in the same text or another. Windows are judged on the given texts, so
    all copies of a passage go, the first one included.

    Returns (doc_id, n_words, removed, text) for every row: the number of words before, the
    ranges of words taken out (start, end exclusive), and the words left, joined by one space.
    A repeated row is a copy of the other one. A null or empty text gives an empty one.
    Windows count as equal if their 64-bit hashes do.
    """
    if length < GRAM:
        raise ValueError(f"length is {GRAM} words at least")
    job, kind = "repeats", docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    anchors = stored(keyed.select("key", "text").mapInArrow(
        _by_piece(find_anchors, length),
        "anchor long, context long, key long, first int, last int"), job)
    order = ["anchor", "context", "key", "first"]
    marks = stored(anchors.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        compare_neighbours, "key long, first int, last int, whole boolean, part boolean"), job)
    # Copies of a row share a key and have equal marks; as a set these don't grow with the copies.
    partly = marks.where("part").groupBy("key").agg(
        F.collect_set(F.struct("first", "last", "whole")).alias("marks"))
    windows = stored(keyed.select("key", "text").join(partly, "key").mapInArrow(
        _by_piece(hash_windows, length), "window long, key long, first int, whole boolean"), job)
    twice = stored(windows.groupBy("window").count().where("count > 1").select("window"), job)
    extended = windows.where("not whole").join(twice, "window").select(
        "key", "first", F.col("first").alias("last"))
    repeats = marks.where("whole").select("key", "first", "last").union(extended)
    found = repeats.groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("marks"))
    return keyed.join(found, "key", "left").select("doc_id", "text", "marks").mapInArrow(
        _by_piece(cut_words, length), f"doc_id {kind}, n_words long, "
        "removed array<struct<start:int,end:int>>, text string")
