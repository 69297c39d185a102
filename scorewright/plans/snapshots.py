"""Round trips through stored snapshots: CSV accounts, split rows, evaluation results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright.operators import evaluation as ev
from scorewright.plans.accounts import raw_accounts, split_accounts
from scorewright.plans.evaluation import GROUP
from scorewright.sources import snapshots as snap
from scorewright.tables import read_table
from scorewright.workspace import new_run_dir

EVAL_COLUMNS = [*GROUP, "roc_auc", "pr_auc", "brier_score"]


def csv_snapshot(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the account table as CSV with a header and read it back by header names."""
    target = out or f"{new_run_dir(spark, 'csv-snapshot')}/accounts"
    accounts = raw_accounts(spark, tables)
    snap.write_csv(accounts, target)
    return snap.read_csv(spark, target, accounts.schema)


def split_snapshot(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write split rows without labels and the labels apart, then join them back."""
    target = out or new_run_dir(spark, "split-snapshot")
    rows, _ = split_accounts(spark, tables)
    snap.write_split_rows(rows.drop("loaded_at"), target)
    back = snap.read_split_rows(spark, target)
    return back.select(*[c for c in rows.columns if c != "loaded_at"])


def evaluation_snapshot(spark: SparkSession, tables: str, out: str | None = None,
                        model: str | None = None) -> DataFrame:
    """Store metrics and calibration per model, then read them back.

    All stored models are read, or only ``model``; one without metrics is an error.
    """
    target = out or new_run_dir(spark, "evaluation-snapshot")
    scores = read_table(spark, tables, "model_scores")
    metrics = ev.evaluate(scores, GROUP).select(*EVAL_COLUMNS)
    snap.write_by_model(metrics, f"{target}/metrics")
    snap.write_by_model(ev.calibration(scores, GROUP), f"{target}/calibration")
    stored = (spark.read.schema(metrics.schema).parquet(f"{target}/metrics") if model is None
              else stored_model_metrics(spark, target, model, metrics.schema))
    return stored.select(*EVAL_COLUMNS)


def stored_model_metrics(spark: SparkSession, folder: str, model: str, schema) -> DataFrame:
    """Metrics of one model from an evaluation snapshot; an absent model is an error."""
    return snap.read_model(spark, f"{folder}/metrics", schema, model)
