"""Reports over the ``model_scores`` table: metrics, calibration, promotion.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright import layout
from scorewright.functions.expressions import clean_double
from scorewright.operators import evaluation as ev
from scorewright.tables import read_table

GROUP = ["model_name", "model_version", "split"]
BASELINE = {"model_name": "baseline", "model_version": "v1.0.0"}


def _scores(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "model_scores")


def evaluate_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """ROC AUC, average precision, Brier score, n and positives per model, version, split."""
    return ev.evaluate(_scores(spark, tables), GROUP)


def roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Exact ROC AUC per model, version and split; ties count one half."""
    return evaluate_classifier(spark, tables).select(*GROUP, "roc_auc")


def average_precision(spark: SparkSession, tables: str) -> DataFrame:
    """Step-wise average precision per model, version and split (stored as pr_auc)."""
    return evaluate_classifier(spark, tables).select(*GROUP, "pr_auc")


def brier_score(spark: SparkSession, tables: str) -> DataFrame:
    """Mean squared error of the probability per model, version and split."""
    return ev.brier(_scores(spark, tables), GROUP).select(*GROUP, "brier_score")


def calibration_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Mean probability and positive rate per non-empty tenth of the probability range."""
    return ev.calibration(_scores(spark, tables), GROUP, n_bins=10).select(
        *GROUP, "bin", "mean_predicted_value", "fraction_of_positives", "n")


def roc_auc_binned(spark: SparkSession, tables: str) -> DataFrame:
    """Histogram-based ROC AUC, within 0.001 of the exact value for very large tables."""
    return ev.roc_auc_binned(_scores(spark, tables), GROUP)


def evaluation_by_run(spark: SparkSession, tables: str) -> DataFrame:
    """Metrics per scoring run, to compare repeated runs of one model version."""
    keys = ["run_id", *GROUP]
    return ev.evaluate(_scores(spark, tables), keys).select(
        *keys, "roc_auc", "pr_auc", "brier_score", "n")


def score_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Missing, NaN, out-of-range and repeated scored rows per model and version."""
    return ev.score_quality(_scores(spark, tables), ["model_name", "model_version"])


def lift_table(spark: SparkSession, tables: str) -> DataFrame:
    """How many defaults the riskiest tenths of each model's scores capture."""
    return ev.lift(_scores(spark, tables), GROUP)


def score_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Population stability of the scores between successive runs of each model."""
    return ev.score_drift(_scores(spark, tables))


def segment_evaluation(spark: SparkSession, tables: str) -> DataFrame:
    """Metrics per model for customer groups by sex, education and marital status.

    An account's groups are those of its last row in time order. Scores are counted per account
    and value before they meet the accounts; adaptive execution splits an account that still has
    a large share of them.
    """
    columns = {"SEX": "x2", "EDUCATION": "x3", "MARRIAGE": "x4"}
    raw = read_table(spark, tables, "credit_raw")
    order = ["loaded_at", *layout.RAW_FEATURES, "y"]
    last = F.max_by(F.struct(*columns.values()),
                    F.struct(*[F.struct(F.col(c).isNull(), F.col(c)) for c in order]))
    accounts = raw.groupBy("id").agg(last.alias("_a"))
    usable = ev.usable_scores(_scores(spark, tables), [*GROUP, "id"])
    scores = ev.score_histogram(usable, [*GROUP, "id"]).join(accounts, "id", "left")
    # A missing value is NaN until the end, since groups are joined on it.
    cells = F.array(*[F.struct(F.lit(name).alias("column"), F.coalesce(
        F.col("_a")[c], F.lit(float("nan"))).alias("value")) for name, c in columns.items()])
    keys = [*GROUP, "column", "value"]
    hist = (scores.select(*GROUP, "p", "pos", "neg", F.inline(cells)).groupBy(*keys, "p")
            .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    return ev.evaluate_histogram(hist, keys).withColumn("value", clean_double("value")).select(
        *keys, "roc_auc", "pr_auc", "brier_score", "n", "positives")


def promotion_decision(spark: SparkSession, tables: str, split: str = "validation",
                       baseline: dict[str, str] | None = None) -> DataFrame:
    """Promotion verdict of every model version against the baseline version."""
    # Filter before evaluating, so only this split is read and ranked; the
    # metrics (one row per version) are stored once, so the candidate and the
    # baseline side do not each redo the ranking.
    metrics = ev.evaluate(_scores(spark, tables).where(F.col("split") == split),
                          GROUP).checkpoint(eager=True)
    return ev.promotion_decision(metrics, ["model_name", "model_version"],
                                 baseline or BASELINE, join_cols=["split"])
