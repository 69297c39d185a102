"""Find credentials in texts, and mask them, with SQL expressions only.

Two kinds of evidence give spans. Named patterns match assignments to password-like names,
access keys and long hexadecimal strings. Beside them, every long run of characters of one
class is scanned with a sliding window: where the Shannon entropy of the window's characters
reaches the limit of the class, the run looks random, and becomes a span as well. Parts of a
run that a named pattern or the allow-list covers are cut out of it beforehand.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Pattern:
    """A kind of secret: matches of ``regex`` whose ``group`` has ``least`` characters."""

    kind: str
    regex: str
    group: int = 0
    least: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Characters that a random string is made of, and the entropy that gives it away."""

    kind: str
    alphabet: str
    limit: float


PATTERNS = (
    Pattern("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                      r"([A-Za-z0-9+/_.=-]+)", 2, 6),
    Pattern("access", "AKIA[A-Z0-9]{16,}"),
    # Greedy runs, so a minimum in the pattern finds the same runs as a later length test.
    Pattern("hex", "[0-9a-f]{24,}"),
)
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
#: Of random strings as long as the window, the limits miss one in a hundred at most. Only with
#: signs it is one in six, as paths and words joined by signs come close to random strings.
CLASSES = (
    CharacterClass("random_hex", "0123456789ABCDEFabcdef", 2.9),
    CharacterClass("random_text", "0123456789+/=_-" + LETTERS, 3.9),
    CharacterClass("random_mixed", "0123456789" + LETTERS, 3.6),
    CharacterClass("random_upper", "0123456789" + LETTERS[:26], 3.4),
    CharacterClass("random_lower", "0123456789" + LETTERS[26:], 3.4),
)
#: Strings that look random but are no secrets.
ALLOWED = (
    r"^[A-Za-z]+$",  # long words
    r"^[0-9]+$",  # numbers
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
    r"(?i)example|0123456789|abcdefgh",  # placeholders
)
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _spans(matches: Column, gaps: Column, rank: int, kind: str) -> Column:
    """Where the matches lie, given the text between them; offsets in code points."""
    none = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def step(seen: Column, pair: Column) -> Column:
        start = seen["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.concat(seen["found"], F.array(span)).alias("found"))

    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(matches)).alias("gap"), matches.alias("match"))
    return F.when(F.size(matches) > 0, F.aggregate(pairs, none, step, lambda s: s["found"])) \
        .otherwise(F.array().cast(SPANS))


def _class_regex(alphabet: str, least: int) -> str:
    one = "[" + alphabet.replace("-", r"\-") + "]"
    return f"(?<!{one}){one}{{{least},}}"


def hot_range(run: Column, kind: CharacterClass, window: int) -> Column:
    """The part of a run covered by windows of high entropy, as struct(start, end), or null.

    ``start`` is where the first such window starts and ``end`` where the last one ends.
    The window moves one character at a time: the counts of the characters that enter and
    leave change by one, and with them the sum of n log2 n, which gives the entropy.
    """
    places = F.transform(F.split(run, ""), lambda c: F.instr(F.lit(kind.alphabet), c) - 1)
    # As the variable of a lambda, the places are found once and not again for every step.
    return F.get(F.transform(F.array(places), lambda p: _walk(p, kind, window)), F.lit(0))


def _walk(places: Column, kind: CharacterClass, window: int) -> Column:
    """``hot_range`` of a run, given where in the alphabet its characters are."""
    weight = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)])

    def move(state: Column, i: Column) -> Column:
        enters = F.element_at(places, i)
        leaves = F.when(i > window, F.element_at(places, F.greatest(i - window, F.lit(1)))).otherwise(-1)
        more, less = F.get(state["counts"], enters), F.get(state["counts"], leaves)
        same = enters == leaves
        total = F.when(same, state["total"]).otherwise(
            state["total"] + F.get(weight, more + 1) - F.get(weight, more)
            + F.when(leaves >= 0, F.get(weight, less - 1) - F.get(weight, less)).otherwise(0.0))
        counts = F.when(same, state["counts"]).otherwise(F.transform(
            state["counts"], lambda n, at: n + (at == enters).cast("int")
            - (at == leaves).cast("int")))
        hot = (i >= window) & (math.log2(window) - total / window >= kind.limit)
        return F.struct(
            counts.alias("counts"), total.alias("total"),
            F.when(hot, F.coalesce(state["start"], i - window)).otherwise(state["start"])
            .alias("start"),
            F.when(hot, i).otherwise(state["end"]).alias("end"))

    begin = F.struct(F.array_repeat(F.lit(0), len(kind.alphabet)).alias("counts"),
                     F.lit(0.0).alias("total"), F.lit(None).cast("int").alias("start"),
                     F.lit(None).cast("int").alias("end"))

    def ended(state: Column) -> Column:
        return F.when(state["end"].isNotNull(), F.struct(state["start"].alias("start"),
                                                         state["end"].alias("end")))

    return F.aggregate(F.sequence(F.lit(1), F.size(places)), begin, move, ended)


def _blanked(run: Column, start: Column, spans: Column) -> Column:
    """A run that starts at ``start``, with spaces in place of what the spans cover of it."""
    end = start + F.length(run)

    def blank(text: Column, s: Column) -> Column:
        first = F.greatest(s["start"], start)
        length = F.least(s["end"], end) - first
        return F.overlay(text, F.repeat(F.lit(" "), length), first - start + 1, length)

    return F.aggregate(F.filter(spans, lambda s: (s["start"] < end) & (s["end"] > start)),
                       run, blank)


def _open_parts(runs: Column, allow: str, window: int) -> Column:
    """Parts (at, run) of runs that neither named spans nor the allow-list cover."""
    def pair(at: Column, run: Column) -> Column:
        return F.struct(at.alias("at"), run.alias("run"))

    def found(run: Column, regex: str) -> tuple[Column, Column]:
        matches = F.regexp_extract_all(run, F.lit(regex), F.lit(0))
        return matches, _spans(matches, F.split(run, regex, -1), 0, "")

    def parts(r: Column) -> Column:
        matches, places = found(r["run"], f"[^ ]{{{window},}}")
        return F.transform(F.arrays_zip(matches.alias("run"), places.alias("place")),
                           lambda p: pair(r["at"] + p["place"]["start"], p["run"]))

    unnamed = F.transform(runs, lambda r: pair(r["at"], _blanked(r["run"], r["at"], F.col("named"))))
    # Once more for each part, as some of the allow-list is about whole strings.
    for _ in range(2):
        unnamed = F.transform(F.flatten(F.transform(unnamed, parts)), lambda r: pair(
            r["at"], _blanked(r["run"], F.lit(0), found(r["run"], allow)[1])))
    return F.flatten(F.transform(unnamed, parts))


def with_spans(docs: DataFrame, patterns: Sequence[Pattern] = PATTERNS,
               classes: Sequence[CharacterClass] = CLASSES, window: int = 20,
               allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Find the secrets of every document.

    Returns one row per row of ``docs``: ``row`` (a struct of all its columns, so that no name
    can clash) and ``spans``, an array of (start, rank, end, kind) in order of start and then
    of kind as listed. Offsets count code points of the whole text, the end is exclusive. The
    matches of one pattern don't overlap. A string that looks random is reported without the parts
    that a pattern has matched, and once where several classes find it. A null or empty text has no spans.
    """
    text = F.coalesce("row.text", F.lit(""))
    found = docs.select(F.struct("*").alias("row"))
    for i, p in enumerate(patterns):
        found = found.withColumns({f"match{i}": F.regexp_extract_all(text, F.lit(p.regex), F.lit(0)),
                                   f"gap{i}": F.split(text, p.regex, -1)})
    named = F.concat(*[_named(i, p) for i, p in enumerate(patterns)])
    found = found.select("row", F.array_sort(named).alias("named"))
    for i, c in enumerate(classes):
        regex = _class_regex(c.alphabet, window)
        found = found.withColumns({f"match{i}": F.regexp_extract_all(text, F.lit(regex), F.lit(0)),
                                   f"gap{i}": F.split(text, regex, -1)})
    allow = "|".join(f"({a})" for a in allowed) or "(?!)"

    def random(i: int, c: CharacterClass) -> Column:
        rank = len(patterns) + i
        places = _spans(F.col(f"match{i}"), F.col(f"gap{i}"), rank, c.kind)
        runs = F.transform(F.arrays_zip(F.col(f"match{i}").alias("run"), places.alias("place")),
                           lambda r: F.struct(r["place"]["start"].alias("at"), r["run"].alias("run")))
        hot = F.transform(_open_parts(runs, allow, window), lambda r: F.struct(
            r["at"].alias("at"), hot_range(r["run"], c, window).alias("hot")))
        return F.transform(F.filter(hot, lambda h: h["hot"].isNotNull()), lambda h: F.struct(
            (h["at"] + h["hot"]["start"]).alias("start"), F.lit(rank).alias("rank"),
            (h["at"] + h["hot"]["end"]).alias("end"), F.lit(c.kind).alias("kind")))

    spans = F.concat(F.array().cast(SPANS), *[random(i, c) for i, c in enumerate(classes)])
    found = found.select("row", "named", spans.alias("random"))
    once = F.filter("random", lambda s: ~F.exists("random", lambda t: (
        t["rank"] < s["rank"]) & (t["start"] <= s["start"]) & (t["end"] >= s["end"])))
    return found.select("row", F.array_sort(F.concat("named", once)).alias("spans"))


def _named(i: int, p: Pattern) -> Column:
    """The spans of a pattern's matches, without those whose group is too short."""
    spans = _spans(F.col(f"match{i}"), F.col(f"gap{i}"), i, p.kind)
    if p.least <= 1:
        return spans
    kept = F.filter(F.arrays_zip(F.col(f"match{i}").alias("match"), spans.alias("span")),
                    lambda m: F.length(F.regexp_extract(m["match"], p.regex, p.group)) >= p.least)
    return F.transform(kept, lambda m: m["span"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) of every row, repeated rows included; see ``with_spans``."""
    return with_spans(docs).select("row.doc_id", "spans")


def mask_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Put ``mark`` in place of every secret; overlapping spans get one mark together.

    Keeps all rows and columns. Where there is a column ``n_chars``, it follows the text.
    """
    text, begin = F.col("row.text"), F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        between = F.concat(F.substring(text, state["at"] + 1, span["start"] - state["at"]),
                           F.lit(mark))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], F.concat(state["out"], between))
                        .otherwise(state["out"]).alias("out"))

    masked = F.when(F.size("spans") > 0, F.aggregate(
        "spans", begin, step, lambda s: F.concat(s["out"], F.substring(
            text, s["at"] + 1, F.length(text))))).otherwise(text)
    out = with_spans(docs).select("row", masked.alias("masked"))
    new = {"text": F.col("masked"), "n_chars": F.when(
        F.col("masked") != text, F.length("masked")).otherwise(F.col("row.n_chars"))
        .cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    return out.select(*[(new[c] if c in new else F.col("row").getField(c)).alias(c)
                        for c in docs.columns])
