"""Structured Streaming versions of the incremental jobs.

Every stream keeps its state in a checkpoint folder and writes each
micro-batch with ``foreachBatch`` once, to
``<out>/<table>/batch=<id>/attempt=<unique>``. A batch replayed after a stop
finds its finished attempt and writes nothing; an attempt that stopped half
way has no ``_SUCCESS`` marker and is left aside, never deleted. Readers take
one finished attempt per batch, so a restart from the checkpoint never
counts a row twice.

Jobs whose result needs only the latest state of each key fold finished batches into one
table after every run (``merge_batches``). A log says up to which batch each such table goes,
so a restart reads the newest one and the batches since, however many came before.

Sources are file streams over a folder; ``pattern`` picks files by name, so
a folder of tables can be streamed one table at a time. Runs use
``availableNow``: every file present is processed and the query stops.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorewright.layout import CREDIT_RULES, Rules
from scorewright.operators import evaluation as ev
from scorewright.operators import projection as pj
from scorewright.operators import registry as rg
from scorewright.operators import validation as va
from scorewright.sources import arff
from scorewright.workspace import append, last_entry, list_dirs, path_exists, stored

GROUP = ["model_name", "model_version", "split"]
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(spark: SparkSession, folder: str, schema: StructType, pattern: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally only names matching ``pattern``)."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _finished(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Sub-folders of ``folder`` named ``prefix...`` that hold a ``_SUCCESS`` marker."""
    return [d for d in list_dirs(spark, folder)
            if d.startswith(prefix) and path_exists(spark, f"{folder}/{d}/_SUCCESS")]


def write_batch_once(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch under ``folder`` unless a finished attempt exists."""
    spark = rows.sparkSession
    base = f"{folder}/batch={batch_id}"
    if _finished(spark, base, "attempt="):
        return
    rows.write.mode("errorifexists").parquet(f"{base}/attempt={uuid.uuid4().hex}")


def finished_batches(spark: SparkSession, folder: str, after: int = -1) -> dict[int, str]:
    """The batches later than ``after``, each with the folder of one finished attempt (the first
    by name)."""
    numbers = sorted(int(d.removeprefix("batch=")) for d in list_dirs(spark, folder)
                     if d.startswith("batch="))
    attempts = {n: _finished(spark, f"{folder}/batch={n}", "attempt=") for n in numbers if n > after}
    return {n: f"{folder}/batch={n}/{done[0]}" for n, done in attempts.items() if done}


def read_batches(spark: SparkSession, folder: str, batches: dict[int, str] | None = None
                 ) -> DataFrame:
    """Rows of every micro-batch written by ``write_batch_once``, with ``batch``.

    Without ``batches``, all finished ones are read.
    """
    batches = finished_batches(spark, folder) if batches is None else batches
    if not batches:
        raise FileNotFoundError(f"no finished micro-batch under {folder}")
    return spark.read.option("basePath", folder).parquet(*batches.values()).drop("attempt")


def merge_batches(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """The row of the latest batch for each combination of ``keys``, with ``batch``.

    The result is stored under ``<folder>/_merged`` with the last batch that it covers. The next
    call reads it and later batches only; without any it returns the stored table.
    """
    log = f"{folder}/_merged/log"
    newest = last_entry(spark, log)
    old = json.loads(newest) if newest else {"path": None, "upto": -1}
    later = finished_batches(spark, folder, old["upto"])
    if old["path"] and not later:
        return spark.read.parquet(old["path"])
    rows = read_batches(spark, folder, later)
    if old["path"]:
        rows = rows.unionByName(spark.read.parquet(old["path"]))
    fields = [c for c in rows.columns if c not in keys and c != "batch"]
    latest = rows.groupBy(*keys).agg(F.max(F.struct("batch", *fields)).alias("_l"))
    path = f"{folder}/_merged/{uuid.uuid4().hex}"
    latest.select(*keys, "_l.*").write.mode("errorifexists").parquet(path)
    append(spark, log, json.dumps({"path": path, "upto": max(later)}))
    return spark.read.parquet(path)


def _batch_writer(out: str, table: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, f"{out}/{table}", batch_id)
    return write


def run(stream: DataFrame, out: str, table: str, mode: str = "append",
        handler: Callable[[DataFrame, int], None] | None = None) -> None:
    """Run ``stream`` until every available file is processed."""
    spark = stream.sparkSession
    if spark.conf.get(STATE_STORE, None) in (None, ""):
        spark.conf.set(STATE_STORE, ROCKSDB)
    q = (stream.writeStream.outputMode(mode)
         .foreachBatch(handler or _batch_writer(out, table))
         .option("checkpointLocation", f"{out}/_checkpoint/{table}")
         .trigger(availableNow=True).start())
    q.awaitTermination()


# -- scored rows -> metrics -------------------------------------------------------------

def score_histogram_stream(scores: DataFrame) -> DataFrame:
    """Running (group, score) label counts over a stream of scored rows.

    Copies (same ``score_id``) count once even across batches: the dedupe
    keeps every seen id in the state store.
    """
    usable = scores.select(*GROUP, "score_id", "y", "p").where(
        F.col("p").isNotNull() & ~F.isnan("p")).dropDuplicates(["score_id"])
    y = F.col("y").cast("double")
    return usable.groupBy(*GROUP, "p").agg(F.sum(y).alias("pos"), F.sum(1 - y).alias("neg"))


def scores_stream_metrics(spark: SparkSession, source: str, out: str,
                          pattern: str | None = "model_scores*.parquet",
                          files_per_batch: int | None = None) -> DataFrame:
    """Maintain evaluation metrics over scored rows arriving in ``source``."""
    schema = spark.read.option("pathGlobFilter", pattern or "*").parquet(source).schema
    stream = file_stream(spark, source, schema, pattern, files_per_batch)
    run(score_histogram_stream(stream), out, "histogram", mode="update")
    counts = merge_batches(spark, f"{out}/histogram", [*GROUP, "p"])
    return ev.metrics_from_running(ev.running_totals(counts, GROUP, "p", ev.score_edges(counts)),
                                   GROUP)


# -- stored metric records -> current record ----------------------------------------

def metrics_stream_latest(spark: SparkSession, source: str, out: str,
                          pattern: str | None = "metric_records*.parquet",
                          files_per_batch: int | None = None) -> DataFrame:
    """Keep the current record per (model_name, split) while records arrive.

    The state holds one ``max`` per key over (written_at, record_id), so a late
    older record never replaces a newer one.
    """
    schema = spark.read.option("pathGlobFilter", pattern or "*").parquet(source).schema
    stream = file_stream(spark, source, schema, pattern, files_per_batch)
    latest = stream.groupBy("model_name", "split").agg(
        F.max(F.struct("written_at", "record_id")).alias("_l"))
    run(latest, out, "latest", mode="update")
    best = merge_batches(spark, f"{out}/latest", ["model_name", "split"])
    return best.select("model_name", "split", F.col("_l.record_id").alias("record_id"),
                       F.col("_l.written_at").alias("written_at"))


# -- account rows -> validation counts -----------------------------------------------

def raw_stream_validation(spark: SparkSession, source: str, out: str,
                          pattern: str | None = "credit_raw*.parquet",
                          files_per_batch: int | None = None,
                          rules: Rules = CREDIT_RULES) -> DataFrame:
    """Running validation counts over account rows arriving in ``source``.

    One streaming aggregate holds a counter per rule (state: one row).
    """
    schema = spark.read.option("pathGlobFilter", pattern or "*").parquet(source).schema
    rows = pj.semantic_rename(file_stream(spark, source, schema, pattern, files_per_batch))
    checks = va.gate_checks(rows, rules)
    counts = rows.agg(*[va.count_true(c.violates).alias(f"_c{i}")
                        for i, c in enumerate(checks)])
    run(counts, out, "counts", mode="complete")
    final = merge_batches(spark, f"{out}/counts", [])
    cells = F.array(*[F.struct(F.lit(i).alias("ordinal"), F.lit(c.rule).alias("rule"),
                               F.lit(c.column).alias("column"),
                               F.col(f"_c{i}").alias("violations"))
                      for i, c in enumerate(checks)])
    return (final.select(F.inline(cells)).where(F.col("violations") > 0)
            .select("rule", "column", "violations"))


# -- registration requests -> write-once publication -----------------------------------

def registry_stream_publish(spark: SparkSession, source: str, out: str,
                            pattern: str | None = "registry_requests*.parquet",
                            files_per_batch: int | None = None) -> DataFrame:
    """Publish requests as they arrive; each version is written once, never replaced.

    Each micro-batch publishes the first request of every version that no
    earlier batch published, as a run named by the batch, and records a
    status for each of its requests. A replayed batch finds its versions in the
    catalog and publishes nothing again; one whose earlier attempt stopped half
    way is published anew.
    """
    schema = spark.read.option("pathGlobFilter", pattern or "*").parquet(source).schema
    registry = rg.Registry(spark, f"{out}/registry")

    def publish(batch: DataFrame, batch_id: int) -> None:
        new = stored(registry.new_versions(batch), "registry-winners")
        if not new.isEmpty():
            registry.write_lineage(new, f"b{batch_id:012d}-{uuid.uuid4().hex}")
        write_batch_once(rg.statuses(batch, registry.catalog()), f"{out}/statuses", batch_id)

    stream = file_stream(spark, source, schema, pattern, files_per_batch)
    run(stream, out, "statuses", handler=publish)
    return read_batches(spark, f"{out}/statuses").select(
        "request_id", "model_name", "model_version", "status")


# -- ARFF files -> typed rows ----------------------------------------------------------

def arff_ingest_stream(spark: SparkSession, landing: str, out: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Parse ARFF files arriving whole in ``landing`` and append their typed rows.

    Files are read line by line, a large one in many tasks; the lines are
    numbered and parsed like a batch scan; malformed lines go to ``<out>/quarantine``. The file
    source records processed files in the checkpoint, so each file is parsed
    once even across restarts.
    """
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.option("recursiveFileLookup", True).text(landing).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"), "value")

    def parse(batch: DataFrame, batch_id: int) -> None:
        parsed = arff.parse(arff.numbered_lines(batch))
        write_batch_once(parsed.rows, f"{out}/rows", batch_id)
        write_batch_once(parsed.bad_lines, f"{out}/quarantine", batch_id)

    run(files, out, "rows", handler=parse)
    return read_batches(spark, f"{out}/rows").drop("batch")
