"""Find benchmark items inside documents, also where some words were changed.

A copy of an item is a passage within some word edit distance of it. Each edit breaks three of
the item's runs of three words at most, so a copy keeps a known number of them close together.
Wherever a text has that many, the item is compared with the text around them, with free ends:
this finds every copy, also where words were left out or put in. Items of a few words would turn
up by chance that way, and are only found word for word.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.words import pieces, range_hashes, split_words, word_hashes

GRAM = 3
#: Pairs of a run of words and an item that are held at once, unless a single text has more.
MOST_PAIRS = 2_000_000
#: Bytes as they are compared: a-z for A-Z, and a space for ASCII signs.
FOLDED = np.array([ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 0x20
                   for b in range(128)] + list(range(128, 256)), np.uint8)
#: Thai and Lao, Burmese, Khmer, kana, Han and full-width characters: scripts without spaces.
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3000, 0x31FF),
            (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF00, 0xFFEF),
            (0x20000, 0x323AF))
#: The first two bytes of such characters in UTF-8, as one number.
LEADS = np.unique([int.from_bytes(chr(c).encode()[:2]) for a, b in UNSPACED
                   for c in range(a, b + 1, 64)])
#: Their signs, which separate words as ASCII signs do.
SIGNS = np.array([int.from_bytes(c.encode()) for c in
                  "\u3000、。〈〉《》「」『』【】〔〕〜・！＂（），－．／：；？［］｛｝～｡｢｣､･"])


def item_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the bounds of each text in them. In scripts without spaces every
    character is a word."""
    words = split_words(texts, FOLDED)
    data, first, last = words.data, words.first, words.last
    lead = np.flatnonzero(data >= 0xE0)
    lead = lead[np.isin(data[lead].astype(np.int64) << 8 | data[lead + 1], LEADS)]
    if not len(lead):
        return words.hashes(), words.bounds
    end = lead + 3 + (data[lead] >= 0xF0)
    first, last = (np.unique(np.concatenate([first, lead, np.setdiff1d(end, last)])),
                   np.unique(np.concatenate([last, end, np.setdiff1d(lead, first)])))
    three = np.flatnonzero(last - first == 3)
    code = data[first[three][:, None] + np.arange(3)].astype(np.int64) @ [1 << 16, 1 << 8, 1]
    signs = three[np.isin(code, SIGNS)]
    first, last = np.delete(first, signs), np.delete(last, signs)
    return word_hashes(data, first, last), np.searchsorted(first, words.offsets)


def distances(a: Sequence[int], b: Sequence[int], free: bool = False) -> Iterator[int]:
    """The word edit distance of ``a`` to each beginning of ``b`` that has a word, or if ``free``,
    to the closest passage that ends there. The columns of the table are held in the bits of
    integers (Myers)."""
    where: dict[int, int] = defaultdict(int)
    for i, word in enumerate(a):
        where[word] |= 1 << i
    full, top = (1 << len(a)) - 1, 1 << (len(a) - 1)
    up, down, distance = full, 0, len(a)
    for word in b:
        match = where.get(word, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        more, less = down | (~(diagonal | up) & full), up & diagonal
        distance += bool(more & top) - bool(less & top)
        more, less = ((more << 1) | (not free)) & full, (less << 1) & full
        up, down = less | (~(diagonal | more) & full), more & diagonal
        yield distance


def edit_distance(a: Sequence[int], b: Sequence[int]) -> int:
    """Word edit distance."""
    return [len(a), *distances(a, b)][-1] if a else len(b)


def closest(item: list[int], text: list[int]) -> tuple[int, int, int]:
    """Start, end and edits of the passage of a text that is closest to an item."""
    def best(found: Iterator[int]) -> tuple[int, int]:
        edits, end = len(item), 0
        for at, distance in enumerate(found, 1):
            if distance < edits or distance == edits and at == end + 1:
                edits, end = distance, at
        return edits, end

    edits, end = best(distances(item, text, free=True))
    return end - best(distances(item[::-1], text[:end][::-1]))[1], end, edits


@dataclass
class ItemIndex:
    """Benchmark items, ready to be looked up in documents.

    edits: share of an item's words that may differ. least: items with fewer words are only found
    word for word.
    """

    ids: list
    texts: list[str | None]
    edits: float = 0.2
    least: int = 8
    words: list[np.ndarray] = field(init=False)

    def __post_init__(self) -> None:
        hashes, bounds = item_words(pa.array(self.texts, pa.large_string()))
        self.words = [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.array([len(words) for words in self.words], np.int64)

    @cached_property
    def grams(self) -> tuple[np.ndarray, np.ndarray]:
        """All runs of three words with their item, in order of the run's hash."""
        words = np.concatenate([np.zeros(0, np.uint64), *self.words])
        item = np.repeat(np.arange(len(self.words)), self.lengths)
        first = np.arange(max(0, len(words) - GRAM + 1))
        first = first[(item[first] == item[first + GRAM - 1])
                      & (self.lengths[item[first]] >= self.least)]
        grams, item = range_hashes(words, first, GRAM), item[first]
        order = np.lexsort((item, grams))
        grams, item = grams[order], item[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (item[1:] != item[:-1])
        return grams[new], item[new]

    @cached_property
    def short(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """For each length under ``least``, the hashes of whole items in order, and the items."""
        out = {}
        for n in range(1, self.least):
            items = np.flatnonzero(self.lengths == n)
            if len(items):
                hashes = range_hashes(np.concatenate([self.words[i] for i in items]),
                                      np.arange(len(items)) * n, n)
                order = np.argsort(hashes, kind="stable")
                out[n] = hashes[order], items[order]
        return out

    @cached_property
    def seen(self) -> np.ndarray:
        """A table by the last 20 bits of a hash, to pass over most runs of words at once."""
        table = np.zeros(1 << 20, bool)
        table[self.grams[0] & np.uint64((1 << 20) - 1)] = True
        return table


def _likely_passages(index: ItemIndex, places: np.ndarray, items: np.ndarray, bounds: np.ndarray
                     ) -> Iterator[tuple[int, int, int]]:
    """(item, first, last) of the passages that share enough runs of words with an item.

    places, items: where the runs of each item are, in order of place.
    """
    order = np.argsort(items, kind="stable")
    places, items = places[order], items[order]
    text = np.searchsorted(bounds, places, "right") - 1
    length = index.lengths[items]
    edits = (index.edits * length).astype(np.int64)
    to = np.arange(len(items)) + np.maximum(length - GRAM + 1 - GRAM * edits, 1) - 1
    reach, end = length + edits, np.minimum(to, len(items) - 1)
    near = np.flatnonzero((to == end) & (items[end] == items) & (text[end] == text)
                          & (places[end] - places <= reach - GRAM))
    items, text, reach = items[near], text[near], reach[near]
    first = np.maximum(places[end[near]] + GRAM - reach, bounds[text])
    last = np.minimum(places[near] + reach, bounds[text + 1])
    new = np.ones(len(near) + 1, bool)
    new[1:-1] = (items[1:] != items[:-1]) | (first[1:] >= last[:-1])
    at = np.flatnonzero(new)
    yield from zip(items[at[:-1]].tolist(), first[at[:-1]].tolist(), last[at[1:] - 1].tolist())


def _short_items(index: ItemIndex, hashes: np.ndarray, bounds: np.ndarray
                 ) -> Iterator[tuple[int, int, int]]:
    """(text, item, start) of the first place of each short item in each text."""
    for n, (known, items) in index.short.items():
        runs = range_hashes(hashes, np.arange(max(0, len(hashes) - n + 1)), n)
        at = np.minimum(np.searchsorted(known, runs), len(known) - 1)
        places = np.flatnonzero(known[at] == runs)
        text = np.searchsorted(bounds, places, "right") - 1
        whole = places + n <= bounds[text + 1]
        places, text = places[whole], text[whole]
        _, once = np.unique(np.column_stack([text, at[places]]), axis=0, return_index=True)
        for place, of in zip(places[once].tolist(), text[once].tolist()):
            same = slice(at[place], np.searchsorted(known, runs[place], "right"))
            for item in items[same].tolist():
                yield of, item, place - int(bounds[of])


def find_items(texts: pa.Array, index: ItemIndex) -> list[list[dict]]:
    """For each text, the items it holds and where: the passage with the fewest edits of each."""
    found: list[dict[int, dict]] = [{} for _ in range(len(texts))]
    hashes, bounds = item_words(texts)
    grams = range_hashes(hashes, np.arange(max(0, len(hashes) - GRAM + 1)), GRAM)
    places = np.flatnonzero(index.seen[grams & np.uint64((1 << 20) - 1)])
    places = places[places + GRAM <= bounds[np.searchsorted(bounds, places, "right")]]
    known, items = index.grams
    low = np.searchsorted(known, grams[places])
    count = np.searchsorted(known, grams[places], "right") - low
    if count.sum() > MOST_PAIRS and len(texts) > 1:
        half = len(texts) // 2
        return find_items(texts[:half], index) + find_items(texts[half:], index)
    row = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
    for item, first, last in _likely_passages(index, np.repeat(places, count), items[row], bounds):
        start, end, edits = closest(index.words[item].tolist(), hashes[first:last].tolist())
        if edits <= int(index.edits * index.lengths[item]):
            text = int(np.searchsorted(bounds, first, "right")) - 1
            if item not in found[text] or edits < found[text][item]["edits"]:
                begin = first - int(bounds[text])
                found[text][item] = {"item_id": index.ids[item], "start": begin + start,
                                     "end": begin + end, "edits": edits}
    for text, item, start in _short_items(index, hashes, bounds):
        found[text][item] = {"item_id": index.ids[item], "start": start,
                             "end": start + len(index.words[item]), "edits": 0}
    return [[f for _, f in sorted(of.items())] for of in found]


def _find_all(texts: pa.Array, index: ItemIndex) -> list[list[dict]]:
    return [found for piece in pieces(pa.record_batch({"text": texts}))
            for found in find_items(piece.column("text"), index)]


def item_blocks(benchmark: DataFrame, size: int = 20_000) -> Iterator[ItemIndex]:
    """Indexes of about ``size`` items each, so that none grows with the benchmark.

    benchmark: (item_id, text). Items without words are never found.
    """
    blocks = max(1, math.ceil(benchmark.count() / size))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for b in range(blocks):
        rows = benchmark.where(part == b).select("item_id", "text").collect()
        yield ItemIndex([r["item_id"] for r in rows], [r["text"] for r in rows])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, end, edits) for each document and each item it holds.

    An item is held where some passage is within a word edit distance of a fifth of its words,
    or equal to it if it has under eight. start and end count words of the text, where signs
    separate words like spaces, and each character of a script without spaces is a word.
    Repeated rows of documents or items give repeated results.
    """
    kinds = [t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"),
                                                              (benchmark, "item_id"))]
    schema = "doc_id {}, item_id {}, start int, end int, edits int".format(*kinds)
    item = benchmark.select("item_id").limit(0).toArrow().schema.field("item_id").type

    def search(index: ItemIndex) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = _find_all(batch.column("text"), index)
                flat = [leak for of in found for leak in of]
                rows = np.repeat(np.arange(len(found)), [len(of) for of in found])
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    "item_id": pa.array([leak["item_id"] for leak in flat], item),
                    **{c: pa.array([leak[c] for leak in flat], pa.int32())
                       for c in ("start", "end", "edits")}})

        return docs.select("doc_id", "text").mapInArrow(run, schema)

    return reduce(DataFrame.union, map(search, item_blocks(benchmark)))


def _is_clean(index: ItemIndex) -> Callable[[str], Column]:
    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([not found for found in _find_all(texts, index)], pa.bool_())

    return clean


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for index in item_blocks(benchmark):
        docs = docs.where(_is_clean(index)("text"))
    return docs
