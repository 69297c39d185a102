"""Ranking and calibration metrics over scored tables, grouped by any keys.

Input is a scored table with a 0/1 label, a probability and grouping columns
(model, version, split, run...). One job evaluates every group at once.

Exact ROC AUC and average precision need running label totals over the
scores of a group in descending order. A window ordered over a whole group
would put that group in one task, so the running sums are built in two
levels instead:

1. ``score_histogram`` collapses rows to one row per (group, distinct score)
   with positive and negative counts. Partial aggregation makes heavy ties
   and repeated rows cheap before any shuffle. The histogram is stored once
   as a Parquet table in the shared checkpoint folder, so both levels below
   read it instead of recomputing it from the scored table.
2. Distinct scores are cut into ranges at approximate quantiles of the
   distinct scores (as many as the histogram's size asks for, found by one
   sketch aggregate), so ranges hold similar numbers of rows even when a model's
   scores crowd into a narrow interval. Totals per (group, range) are small;
   a window over those ranges gives each range the counts above it, and a
   window inside each (group, range) finishes the running sums.

Nothing but the small per-range totals moves between the two levels, and no
task holds more than one range of one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.functions.expressions import calibration_bin
from scorewright.functions.ranges import quantile_edges, with_range_index
from scorewright.operators.ordering import with_positions
from scorewright.workspace import stored

ROWS_PER_RANGE = 1_000_000  # distinct scores that one task ranks
BINNED_WIDTH = 1.0 / 65536  # histogram width for the approximate AUC


def usable_scores(scored: DataFrame, group_cols: Sequence[str], label: str = "y",
                  prob: str = "p", row_id: str | None = "score_id") -> DataFrame:
    """Rows that can be evaluated: one per ``row_id`` (copies once), p not NULL/NaN."""
    keep = list(dict.fromkeys([*group_cols, label, prob] + ([row_id] if row_id else [])))
    rows = scored.select(*keep).where(F.col(prob).isNotNull() & ~F.isnan(prob))
    if row_id:
        rows = rows.distinct()  # copies of a row are equal in all columns
    return rows


def score_histogram(usable: DataFrame, group_cols: Sequence[str], label: str = "y",
                    prob: str = "p") -> DataFrame:
    """One row per group and distinct score with double ``pos`` and ``neg`` counts."""
    y = F.col(label).cast("double")
    return (usable.groupBy(*group_cols, prob)
            .agg(F.sum(y).alias("pos"), F.sum(F.lit(1.0) - y).alias("neg")))


def score_edges(hist: DataFrame, prob: str = "p", rows_per_range: int = ROWS_PER_RANGE
                ) -> list[float]:
    """Edges at approximate quantiles that cut a stored histogram into ranges of about
    ``rows_per_range`` rows."""
    return quantile_edges(hist, F.col(prob), -(-hist.count() // rows_per_range))


def running_totals(hist: DataFrame, group_cols: Sequence[str], prob: str,
                   edges: Sequence[float]) -> DataFrame:
    """Add ``tp`` and ``fp``: label totals at scores >= this one within the group.

    ``edges`` cut the scores into ranges (see ``score_edges``). Group columns hold no nulls.
    """
    g = list(group_cols)
    hb = with_range_index(hist, F.col(prob), edges, "_bucket")
    totals = hb.groupBy(*g, "_bucket").agg(F.sum("pos").alias("_bpos"),
                                            F.sum("neg").alias("_bneg"))
    above = Window.partitionBy(*g).orderBy(F.desc("_bucket")).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        *g, "_bucket",
        F.coalesce(F.sum("_bpos").over(above), F.lit(0.0)).alias("_pos_above"),
        F.coalesce(F.sum("_bneg").over(above), F.lit(0.0)).alias("_neg_above"))
    within = Window.partitionBy(*g, "_bucket").orderBy(F.desc(prob)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (hb.join(offsets, [*g, "_bucket"])
            .withColumn("tp", F.col("_pos_above") + F.sum("pos").over(within))
            .withColumn("fp", F.col("_neg_above") + F.sum("neg").over(within))
            .drop("_bucket", "_pos_above", "_neg_above"))


def metrics_from_running(running: DataFrame, group_cols: Sequence[str],
                         prob: str = "p") -> DataFrame:
    """ROC AUC, average precision, Brier score, n and positives per group."""
    p = F.col(prob)
    P = F.sum("pos")
    N = F.sum("neg")
    return running.groupBy(*group_cols).agg(
        F.try_divide(F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2)), P * N)
        .alias("roc_auc"),
        F.try_divide(F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))), P)
        .alias("pr_auc"),
        F.try_divide(F.sum(F.col("pos") * (1 - p) * (1 - p) + F.col("neg") * p * p), P + N)
        .alias("brier_score"),
        (P + N).cast("long").alias("n"),
        P.cast("long").alias("positives"),
    )


def evaluate(scored: DataFrame, group_cols: Sequence[str], label: str = "y",
             prob: str = "p", row_id: str | None = "score_id") -> DataFrame:
    """ROC AUC, average precision (``pr_auc``), Brier score, n and positives.

    ROC AUC counts tied (positive, negative) pairs one half and is NULL when a
    group lacks either class; average precision is the step-wise sum of
    precision at each distinct score weighted by its positives.
    """
    usable = usable_scores(scored, group_cols, label, prob, row_id)
    return evaluate_histogram(score_histogram(usable, group_cols, label, prob), group_cols, prob)


def evaluate_histogram(hist: DataFrame, group_cols: Sequence[str], prob: str = "p") -> DataFrame:
    """The metrics of ``evaluate`` from ``pos`` and ``neg`` counts per group and score."""
    hist = stored(hist, "score-histogram")
    return metrics_from_running(running_totals(hist, group_cols, prob, score_edges(hist, prob)),
                                group_cols, prob)


def brier(scored: DataFrame, group_cols: Sequence[str], label: str = "y", prob: str = "p",
          row_id: str | None = "score_id") -> DataFrame:
    """Brier score and n per group: one aggregate over the usable rows, with no
    ranking work (no histogram, ranges or windows)."""
    usable = usable_scores(scored, group_cols, label, prob, row_id)
    err = F.col(prob) - F.col(label).cast("double")
    return usable.groupBy(*group_cols).agg(F.avg(err * err).alias("brier_score"),
                                           F.count(F.col(label)).alias("n"))


def calibration(scored: DataFrame, group_cols: Sequence[str], n_bins: int = 10,
                label: str = "y", prob: str = "p",
                row_id: str | None = "score_id") -> DataFrame:
    """Mean probability and positive rate per non-empty equal-width bin."""
    usable = usable_scores(scored, group_cols, label, prob, row_id)
    return (usable.withColumn("bin", calibration_bin(prob, n_bins))
            .groupBy(*group_cols, "bin")
            .agg(F.avg(prob).alias("mean_predicted_value"),
                 F.avg(F.col(label).cast("double")).alias("fraction_of_positives"),
                 F.count(F.lit(1)).alias("n")))


def roc_auc_binned(scored: DataFrame, group_cols: Sequence[str], label: str = "y",
                   prob: str = "p", row_id: str | None = "score_id") -> DataFrame:
    """Approximate ROC AUC from fixed-width score histograms.

    Scores in [0, 1] are cut into bins of width 2^-16; pairs inside one
    bin count one half. Scores outside [0, 1] keep their exact value.
    """
    g = list(group_cols)
    usable = usable_scores(scored, g, label, prob, row_id)
    p = F.col(prob)
    key = F.when((p >= 0) & (p <= 1), F.floor(p / BINNED_WIDTH) * BINNED_WIDTH).otherwise(p)
    hist = score_histogram(usable.withColumn("_bin", key), g, label, "_bin")
    return evaluate_histogram(hist, g, "_bin").select(*g, F.col("roc_auc").alias("roc_auc_approx"))


def score_quality(scored: DataFrame, group_cols: Sequence[str], prob: str = "p",
                  row_id: str = "score_id") -> DataFrame:
    """Unusable and repeated scored rows per group.

    Rows with one ``row_id`` are copies, so they are first reduced to one row
    per id with their count (a partial aggregate, so a large group of copies
    is combined before the shuffle). Every count below weighs an id by its
    copies; the distinct scores are counted once per id. This needs a single
    distinct aggregate, which Spark plans without multiplying rows.
    """
    g = list(group_cols)
    ids = scored.groupBy(*g, row_id).agg(F.count(F.lit(1)).alias("_n"),
                                         F.any_value(prob).alias("_p"))
    p = F.col("_p")
    nan = F.coalesce(F.isnan(p), F.lit(False))
    n = F.col("_n")

    def weighted(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("long")

    return ids.groupBy(*g).agg(
        F.sum(n).cast("long").alias("rows"),
        (F.sum(n) - F.count(F.lit(1))).cast("long").alias("copies"),
        weighted(p.isNull()).alias("null_p"),
        weighted(nan).alias("nan_p"),
        weighted(~nan & ((p < 0) | (p > 1))).alias("out_of_range"),
        F.count_distinct(F.when(~nan, p)).alias("distinct_scores"),
    )


def lift(scored: DataFrame, group_cols: Sequence[str], parts: int = 10, label: str = "y",
         prob: str = "p", row_id: str = "score_id") -> DataFrame:
    """How many positives each tenth of a group holds, riskiest rows first.

    Rows are ranked by descending score, ties by ``row_id``; ``decile`` 1 holds the highest
    scores. ``lift`` is the positive rate over the group's, ``captured`` the share of the group's
    positives in this and all higher-scored parts; both are null without positives. Ranks come
    from global positions, so no task holds a whole group.
    """
    g = list(group_cols)
    rows = usable_scores(scored, g, label, prob, row_id)
    placed, _ = with_positions(rows, [*g, -F.col(prob), row_id], "_at")
    totals = placed.groupBy(*g).agg(F.min("_at").alias("_start"), F.count(F.lit(1)).alias("_n"),
                                    F.sum(label).alias("_positives"))
    decile = F.expr(f"CAST({parts} * (_at - _start) DIV _n + 1 AS INT)")
    tenths = placed.join(totals, g).groupBy(*g, decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(label).cast("long").alias("positives"),
        F.min(prob).alias("min_p"), F.max(prob).alias("max_p"),
        F.first("_n").alias("_n"), F.first("_positives").alias("_positives"))
    so_far = Window.partitionBy(*g).orderBy("decile").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)  # one row per part
    return tenths.select(
        *g, "decile", "rows", "positives", "min_p", "max_p",
        F.try_divide(F.col("positives") / F.col("rows"), F.col("_positives") / F.col("_n"))
        .alias("lift"),
        F.try_divide(F.sum("positives").over(so_far), F.col("_positives")).alias("captured"))


def score_drift(scored: DataFrame, model_col: str = "model_name", run_col: str = "run_id",
                time_col: str = "scored_at", prob: str = "p", row_id: str = "score_id",
                n_bins: int = 10, least_share: float = 0.0001) -> DataFrame:
    """Population stability index between each run of a model and the run before it.

    Runs are ordered by their earliest score. One row per run and calibration bin that holds
    scores of either run; a share of 0 counts as ``least_share`` in the contribution. Rows are
    reduced to one row of bin counts per run, and the rest works on these.
    """
    usable = scored.select(model_col, run_col, time_col, prob, row_id).where(
        F.col(prob).isNotNull() & ~F.isnan(prob)).distinct().withColumn(
        "_bin", calibration_bin(prob, n_bins))
    shares = F.array(*[F.count_if(F.col("_bin") == i) / F.count(F.lit(1)) for i in range(n_bins)])
    runs = usable.groupBy(model_col, run_col).agg(F.min(time_col).alias("_began"),
                                                  shares.alias("_shares"))
    order = Window.partitionBy(model_col).orderBy("_began", run_col)
    pairs = runs.select(
        model_col, run_col, F.lag(run_col).over(order).alias("previous_run_id"),
        F.arrays_zip(F.col("_shares").alias("share"),
                     F.lag("_shares").over(order).alias("previous_share")).alias("_bins")
    ).where(F.col("previous_run_id").isNotNull())

    def part(b: Column) -> Column:
        now, then = (F.when(b[c] == 0, least_share).otherwise(b[c])
                     for c in ("share", "previous_share"))
        return (now - then) * F.ln(now / then)

    psi = F.aggregate("_bins", F.lit(0.0), lambda total, b: total + part(b))
    return (pairs.select(model_col, run_col, "previous_run_id", psi.alias("psi"),
                         F.posexplode("_bins").alias("bin", "_b"))
            .where((F.col("_b.share") > 0) | (F.col("_b.previous_share") > 0))
            .select(model_col, run_col, "bin", "previous_run_id", "_b.share", "_b.previous_share",
                    part(F.col("_b")).alias("contribution"), "psi"))


PROMOTION_MIN_AUC_GAIN = 0.005
PROMOTION_MAX_BRIER_REGRESSION = 0.005


def promotion_columns(auc_gain: Column, pr_gain: Column, brier_change: Column,
                      min_auc_gain: float = PROMOTION_MIN_AUC_GAIN,
                      max_brier_regression: float = PROMOTION_MAX_BRIER_REGRESSION
                      ) -> list[Column]:
    """Deltas with NaN as NULL, and the promotion verdict (NULL never promotes).

    A candidate is promoted when it gains at least ``min_auc_gain`` ROC AUC,
    gains any average precision and loses at most ``max_brier_regression``
    Brier score, all on unrounded doubles.
    """
    a = F.when(~F.isnan(auc_gain), auc_gain)
    r = F.when(~F.isnan(pr_gain), pr_gain)
    b = F.when(~F.isnan(brier_change), brier_change)
    verdict = F.coalesce((a >= min_auc_gain) & (r > 0) & (b <= max_brier_regression),
                         F.lit(False))
    return [a.alias("auc_gain"), r.alias("pr_gain"), b.alias("brier_change"),
            verdict.alias("promoted")]


def promotion_decision(metrics: DataFrame, key_cols: Sequence[str],
                       baseline: dict[str, str], join_cols: Sequence[str] = (),
                       min_auc_gain: float = PROMOTION_MIN_AUC_GAIN,
                       max_brier_regression: float = PROMOTION_MAX_BRIER_REGRESSION
                       ) -> DataFrame:
    """Compare each candidate's metrics with the baseline's.

    ``metrics`` has one row per candidate key (plus ``join_cols``); the row
    whose key equals ``baseline`` is the reference. The baseline side holds at
    most one row per ``join_cols`` value, so it is broadcast; without
    ``join_cols`` it is a single row, read as a scalar subquery. Candidates are
    never compared with each other. With no baseline row there is no output.
    """
    is_base = F.lit(True)
    for k, v in baseline.items():
        is_base = is_base & (F.col(k) == F.lit(v))
    cand = metrics.where(~is_base)
    base = metrics.where(is_base).select(
        *join_cols, F.col("roc_auc").alias("_b_auc"), F.col("pr_auc").alias("_b_pr"),
        F.col("brier_score").alias("_b_brier"))
    if join_cols:
        joined = cand.join(F.broadcast(base), list(join_cols))
    else:
        # One baseline row at most: a scalar subquery, which fails on a second row.
        b = base.select(F.struct(*base.columns).alias("_b")).scalar()
        joined = cand.withColumn("_b", b).where(F.col("_b").isNotNull()).select("*", "_b.*")
    return joined.select(
        *key_cols,
        *promotion_columns(F.col("roc_auc") - F.col("_b_auc"),
                           F.col("pr_auc") - F.col("_b_pr"),
                           F.col("brier_score") - F.col("_b_brier"),
                           min_auc_gain, max_brier_regression))
