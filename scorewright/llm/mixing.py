"""Mix sources to target weights by weighted fair queueing, with SQL expressions only.

The documents of each source queue in a shuffled order, and then once more for a second
pass. A document's virtual finish time is the number of words of its source up to and
including it, divided by the source's target, so that every source reaches its target at
time 1. The mix is all documents in order of finish time until the total budget is spent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.workspace import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Rows that one task puts in order, about; more rows make more ranges.
ROWS_IN_ORDER = 1 << 20


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float
                   ) -> DataFrame:
    """Share out ``share`` times the total size among the sources by weight.

    sizes: (source, source_size), one row per source. In order of source by code point, null
    last, sources take the weights in turn, again from the first when they run out. No target
    exceeds ``most`` times the source's size; what is above goes to the others by weight.
    Adds ``target``.

    Sources are taken in the order in which a rising level of words per unit of weight fills
    them; the final level is that of the first source that stays below its limit.
    """
    named = sizes.withColumn("place", F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("place") % len(weights))
    named = named.withColumns({"weight": weight, "limit": F.col("source_size") * most})
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum("source_size").over(everything) * share
    left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = named.withColumns({
        "level": (budget - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / left,
        "turn": F.row_number().over(order)})
    open_ = F.when(F.col("weight") * F.col("level") < F.col("limit"), F.struct("turn", "level"))
    return (levels.withColumn("last", F.min(open_).over(everything)["level"])
            .select("source", "source_size",
                    F.least("limit", F.col("weight") * F.col("last")).alias("target")))


def range_bits(n: int) -> int:
    """2 to this power is the number of ranges for ``n`` rows: 4,096 at the least."""
    return max(12, (n // ROWS_IN_ORDER).bit_length())


def with_running(rows: DataFrame, value: str, bits: int, job: str) -> DataFrame:
    """Add ``running``: the sum of ``value`` in a source up to and including each row.

    Rows are in order of (lot, doc_id, size), where ``lot`` is a random long. Sums of ranges
    that share its first ``bits`` bits come first, so that no task holds a whole source.
    """
    rows = rows.withColumn("part", F.shiftright("lot", 64 - bits))
    parts = rows.groupBy(F.col("source").alias("of"), F.col("part").alias("nth")).agg(
        F.sum(value).alias("part_size"))
    before = Window.partitionBy("of").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(parts.select("of", "nth", F.coalesce(F.sum("part_size").over(before), F.lit(0))
                                .alias("before")), job)
    inside = Window.partitionBy("source", "part").orderBy("lot", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    return (rows.join(parts, F.col("source").eqNullSafe(F.col("of"))
                      & (F.col("part") == F.col("nth")))
            .withColumn("running", F.col("before") + F.sum(value).over(inside))
            .drop("part", "nth", "of", "before"))


def _cell(finish: Column, cells: int) -> Column:
    return F.least(F.floor(finish * cells), F.lit(2 * cells))


def _cut(queue: DataFrame, budget: float, cells: int) -> tuple[int, float, int]:
    """Where in the global order the budget is spent: a cell, and the last (finish, lot) in it.

    Cells of finish time, ``cells`` for a unit of it, are ranges of the global order. Only the
    cell in which the budget runs out is looked at row by row.
    """
    copies = queue.where("size > 0").select(
        "size", "lot", F.explode(F.array("first", "second")).alias("finish"))
    sums = copies.groupBy(_cell(F.col("finish"), cells).alias("cell")).agg(
        F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.orderBy("cell"))
    full = (sums.select("cell", "size", upto.alias("upto")).where(F.col("upto") > budget)
            .orderBy("cell").first())
    if full is None:
        return 2 * cells + 1, 0.0, 0
    spent = full["upto"] - full["size"]
    order = Window.orderBy("finish", "lot").rowsBetween(Window.unboundedPreceding, 0)
    last = (copies.where(_cell(F.col("finish"), cells) == full["cell"])
            .withColumn("running", F.sum("size").over(order) + F.lit(spent))
            .where(F.col("running") <= budget)
            .agg(F.max(F.struct("finish", "lot")).alias("last")).first()["last"])
    return full["cell"], *(last or (-1.0, 0))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, seed: int = 7) -> DataFrame:
    """Choose how often each document goes into the mix: never, once or twice.

    docs: doc_id, source, text. A document's size is its number of words (0 for a null text).
    Returns (doc_id, size, source_size, target, taken, source) for every row; ``taken`` is the
    number of words that the mix takes, repeats counted. Null is a source of its own. The order
    depends on ``seed``, doc_id and text only, so reruns agree.

    Where the next document of a source is too long for what is left of its target, shorter
    ones that come later fill the gap. ``most`` may not exceed the two passes there are.
    """
    if not 0 < most <= 2 or not 0 < share <= most:
        raise ValueError("share and most are above 0, share is at most most, and most at most 2")
    job = "mixing"
    sized = stored(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
        .cast("long").alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text")
        .alias("lot")), job)
    bits = range_bits(sized.count())
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias(
        "source_size")), weights, share, most), job)
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    queue = stored(_with_source(with_running(sized, "size", bits, job), targets).withColumns({
        "first": F.try_divide("running", "target"),
        "second": F.try_divide(F.col("running") + F.col("source_size"), F.col("target"))}), job)
    cells = 2 << bits
    cell, finish, lot = _cut(queue, budget, cells)

    def inside(at: Column) -> Column:
        here = (at < finish) | ((at == finish) & (F.col("lot") <= lot))
        own = _cell(at, cells)
        return F.coalesce((own < cell) | ((own == cell) & here), F.lit(False)).cast("int")

    chosen = queue.withColumn("times", inside(F.col("first")) + inside(F.col("second")))
    gaps = stored(chosen.groupBy("source").agg(
        (F.first("target") - F.sum(F.col("times") * F.col("size"))).alias("gap")), job)
    fits = (F.col("times") < 2) & (F.col("size") <= F.col("gap"))
    filled = with_running(stored(_with_source(chosen, gaps).drop("running").withColumn(
        "filler", F.when(fits, F.col("size")).otherwise(0)), job), "filler", bits, job)
    more = F.when(F.col("running") <= F.col("gap"), F.col("filler")).otherwise(0)
    return filled.select("doc_id", "size", "source_size", "target",
                         (F.col("times") * F.col("size") + more).cast("long").alias("taken"),
                         "source")


def _with_source(rows: DataFrame, values: DataFrame) -> DataFrame:
    """Add the columns that ``values`` has for each source."""
    values = values.withColumnRenamed("source", "of")
    return rows.join(values, F.col("source").eqNullSafe(F.col("of"))).drop("of")
