"""Streaming jobs over a table's own path, be it one file or a folder of part files.

Each run keeps its checkpoint and output in a fresh folder under the shared
checkpoint folder; pass ``out`` to resume an earlier run instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright.streaming import jobs
from scorewright.tables import table_path
from scorewright.workspace import is_dir, new_run_dir


def _source(spark: SparkSession, tables: str, name: str) -> tuple[str, str | None]:
    """The folder to stream and the file names to take: a file source needs a folder."""
    path = table_path(tables, name)
    return (path, None) if is_dir(spark, path) else (tables, path.rsplit("/", 1)[-1])


def scores_stream_metrics(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Evaluation metrics per model, version and split, maintained over a stream of scores."""
    folder, pattern = _source(spark, tables, "model_scores")
    return jobs.scores_stream_metrics(spark, folder, out or new_run_dir(spark, "scores-stream"),
                                      pattern=pattern)


def metrics_stream_latest(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Current stored metric record per model and split, kept over a stream of records."""
    folder, pattern = _source(spark, tables, "metric_records")
    return jobs.metrics_stream_latest(spark, folder, out or new_run_dir(spark, "metrics-stream"),
                                      pattern=pattern)


def raw_stream_validation(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Validation finding counts kept over a stream of account rows."""
    folder, pattern = _source(spark, tables, "credit_raw")
    return jobs.raw_stream_validation(spark, folder, out or new_run_dir(spark, "raw-stream"),
                                      pattern=pattern)


def registry_stream_publish(spark: SparkSession, tables: str, out: str | None = None
                            ) -> DataFrame:
    """Write-once publication of registration requests arriving as a stream."""
    folder, pattern = _source(spark, tables, "registry_requests")
    return jobs.registry_stream_publish(spark, folder, out or new_run_dir(spark, "registry-stream"),
                                        pattern=pattern)
