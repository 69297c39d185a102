"""A write-once registry of model versions kept as tables on shared storage.

Layout under a registry root:

* ``data/run=<run>/...`` -- what versions carry besides lineage (metrics, calibration,
  models), under a folder unique to the run;
* ``lineage/run=<run>``  -- one lineage row per version;
* ``published/<number>`` -- the log of finished runs, one small file per run, written last;
* ``snapshots/<name>``   -- the lineage of all runs up to a number in one table, and
  ``compacted``, the log of these tables.

A run counts once the log names it, so one that stops midway leaves no half-published
version, and a retry publishes normally. If two runs publish the same version at the same
time, the one that the log names first has it for good, whatever the times of the requests.

Readers take the newest snapshot and the runs since, so a lookup reads as many files after a
hundred thousand runs as after a hundred. Snapshots add files and replace none: a reader that
holds an older one misses nothing.

Within a run, the first request per exact (model_name, model_version), by request time
then request id, wins; every later one is refused. The winner of each key is
found with a ``min`` over a struct (a partial aggregate, so a version asked
for very often is reduced before the shuffle).
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright.workspace import append, last_entry, log_entry, log_length, path_exists, stored

KEY = ["model_name", "model_version"]
LINEAGE_FIELDS = ["training_source", "training_end_index", "feature_version", "n_features",
                  "hyperparameters", "baseline_version", "roc_auc_delta", "pr_auc_delta"]
LINEAGE_COLUMNS = [*KEY, "request_id", "registered_at", *LINEAGE_FIELDS]
LINEAGE_SCHEMA = (
    "model_name string, model_version string, request_id bigint, registered_at timestamp_ntz, "
    "training_source string, training_end_index bigint, feature_version string, "
    "n_features int, hyperparameters array<struct<name:string,value:string>>, "
    "baseline_version string, roc_auc_delta double, pr_auc_delta double")
STORED_SCHEMA = LINEAGE_SCHEMA + ", run string"
SNAPSHOT_SCHEMA = STORED_SCHEMA + ", number bigint"
RUNS_PER_SNAPSHOT = 100  # runs read one by one before their lineage goes into a snapshot


class VersionNotFound(LookupError):
    """Raised when a named model version was never published."""


class VersionExists(RuntimeError):
    """Raised when a version that is already published is published again."""


def first_requests(requests: DataFrame, time_col: str = "requested_at") -> DataFrame:
    """The winning request per version, as lineage rows."""
    packed = F.struct(F.col(time_col).alias("_t"), F.col("request_id").alias("_id"),
                      *[F.col(c).alias(c) for c in LINEAGE_FIELDS])
    best = requests.groupBy(*KEY).agg(F.min(packed).alias("_w"))
    return best.select(*KEY, F.col("_w._id").alias("request_id"),
                       F.col("_w._t").alias("registered_at"),
                       *[F.col(f"_w.{c}").alias(c) for c in LINEAGE_FIELDS])


def first_published(lineage: DataFrame) -> DataFrame:
    """One lineage row per version: that of the run with the lowest ``number`` in the log."""
    fields = [c for c in [*LINEAGE_COLUMNS, "run"] if c not in KEY]
    best = lineage.groupBy(*KEY).agg(F.min_by(F.struct(*fields), "number").alias("_w"),
                                     F.min("number").alias("number"))
    return best.select(*KEY, "number", "_w.*")


def statuses(requests: DataFrame, published: DataFrame) -> DataFrame:
    """published or refused per request, with the publication time of its version."""
    win = published.select(*KEY, F.col("request_id").alias("_win"),
                           F.col("registered_at"))
    return (requests.join(win, KEY, "left")
            .select("request_id", *KEY,
                    F.when(F.col("request_id") == F.col("_win"), F.lit("published"))
                    .otherwise(F.lit("refused")).alias("status"),
                    "registered_at"))


def rejections(requests: DataFrame, published: DataFrame) -> DataFrame:
    """Refused requests with the winning request and whether the content matched."""
    win = published.select(*KEY, F.col("request_id").alias("published_request_id"),
                           *[F.col(c).alias(f"_w_{c}") for c in LINEAGE_FIELDS])
    same = F.lit(True)
    for c in LINEAGE_FIELDS:
        same = same & F.col(c).eqNullSafe(F.col(f"_w_{c}"))
    return (requests.join(win, KEY)
            .where(F.col("request_id") != F.col("published_request_id"))
            .select("request_id", *KEY, "requested_at", "published_request_id",
                    same.alias("same_content")))


def listing(catalog: DataFrame) -> DataFrame:
    """Published versions ranked per model in text (code point) order."""
    w = Window.partitionBy("model_name").orderBy("model_version")
    return catalog.select(*KEY, F.row_number().over(w).cast("int").alias("rank"))


def hyperparameters(catalog: DataFrame) -> DataFrame:
    """One row per published version and hyperparameter entry, in list order."""
    return catalog.select(*KEY, F.posexplode("hyperparameters").alias("ordinal", "hp")).select(
        *KEY, F.col("ordinal").cast("int").alias("ordinal"),
        F.col("hp.name").alias("name"), F.col("hp.value").alias("value"))


class Registry:
    """Registry tables under ``root`` (a folder on shared storage)."""

    def __init__(self, spark: SparkSession, root: str,
                 runs_per_snapshot: int = RUNS_PER_SNAPSHOT):
        self.spark = spark
        self.root = root.rstrip("/")
        self.runs_per_snapshot = runs_per_snapshot

    @property
    def lineage_path(self) -> str:
        return f"{self.root}/lineage"

    @property
    def log(self) -> str:
        return f"{self.root}/published"

    def data_path(self, run: str) -> str:
        return f"{self.root}/data/run={run}"

    @property
    def compacted(self) -> str:
        return f"{self.root}/compacted"

    def _snapshot(self) -> dict:
        """The newest snapshot: its ``path``, the number of log entries that it covers (``upto``)
        and those of them that had no text yet (``open``)."""
        newest = last_entry(self.spark, self.compacted)
        return json.loads(newest) if newest else {"path": None, "upto": 0, "open": []}

    def _published(self) -> tuple[DataFrame, dict]:
        """The first lineage row of each version with its number in the log, and the state of
        the log that it was read from, in the form of ``_snapshot``."""
        old, end = self._snapshot(), log_length(self.spark, self.log)
        runs = {n: log_entry(self.spark, self.log, n) for n in [*old["open"], *range(old["upto"], end)]}
        named = [(n, run) for n, run in runs.items() if run]
        read = self.spark.read
        rows = (read.schema(SNAPSHOT_SCHEMA).parquet(old["path"]) if old["path"]
                else self.spark.createDataFrame([], SNAPSHOT_SCHEMA))
        if named:
            numbers = self.spark.createDataFrame(named, "number bigint, run string")
            recent = read.schema(STORED_SCHEMA).option("recursiveFileLookup", True).parquet(
                *[f"{self.lineage_path}/run={run}" for _, run in named])
            rows = rows.unionByName(recent.join(numbers, "run"))
        state = {"path": old["path"], "upto": end, "open": [n for n, run in runs.items() if not run]}
        return first_published(rows), state

    def catalog(self) -> DataFrame:
        """One lineage row per published version (empty for a new registry), with the
        ``run`` that published it."""
        return self._published()[0].select(*LINEAGE_COLUMNS, "run")

    def compact(self) -> None:
        """Store the lineage of all runs so far as one table, which later readers start from."""
        rows, state = self._published()
        path = f"{self.root}/snapshots/{state['upto']:012d}-{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(path)
        append(self.spark, self.compacted, json.dumps({**state, "path": path}))

    def lookup(self, model_name: str, model_version: str) -> DataFrame:
        """The lineage row of one version; raises ``VersionNotFound`` if absent."""
        row = self.catalog().where((F.col("model_name") == model_name)
                                   & (F.col("model_version") == model_version))
        if row.isEmpty():
            raise VersionNotFound(f"{model_name} {model_version} was never published")
        return row

    def new_versions(self, requests: DataFrame) -> DataFrame:
        """Winning requests of versions not yet in the catalog."""
        return first_requests(requests).join(self.catalog().select(*KEY), KEY, "left_anti")

    def write_data(self, versions: DataFrame, run: str, payload: dict[str, DataFrame] | None = None
                   ) -> None:
        """First phase: everything a version carries apart from lineage."""
        base = self.data_path(run)
        versions.select(*LINEAGE_COLUMNS).write.mode("errorifexists").parquet(
            f"{base}/requests")
        for name, df in (payload or {}).items():
            df.write.mode("errorifexists").parquet(f"{base}/{name}")

    def write_lineage(self, versions: DataFrame, run: str) -> None:
        """Last phase: the lineage rows, and the log entry that makes them count."""
        versions.select(*LINEAGE_COLUMNS, F.lit(run).alias("run")).write.mode(
            "errorifexists").parquet(f"{self.lineage_path}/run={run}")
        number = append(self.spark, self.log, run)
        if number + 1 - self._snapshot()["upto"] >= self.runs_per_snapshot:
            self.compact()

    def register(self, requests: DataFrame, payload: dict[str, DataFrame] | None = None
                 ) -> DataFrame:
        """Publish every new version once and report a status per request.

        The winners are stored once (a Parquet table in a fresh run folder),
        then the data and the lineage are written from that fixed set.
        """
        run = uuid.uuid4().hex
        new = stored(self.new_versions(requests), "registry-winners")
        if not new.isEmpty():
            self.write_data(new, run, payload)
            self.write_lineage(new, run)
        return statuses(requests, self.catalog())

    def publish(self, version_rows: DataFrame, model=None,
                payload: dict[str, DataFrame] | None = None) -> str:
        """Publish given lineage rows, with a fitted pipeline and result tables if given.

        Raises ``VersionExists`` if a version is published already, also if another run
        publishes it meanwhile; what is published stays. Returns the run.
        """
        run = uuid.uuid4().hex
        self._refuse_existing(version_rows, run)
        self.write_data(version_rows, run, payload)
        if model is not None:
            model.write().save(f"{self.data_path(run)}/model")
        self.write_lineage(version_rows, run)
        self._refuse_existing(version_rows, run)
        return run

    def _refuse_existing(self, version_rows: DataFrame, run: str) -> None:
        others = self.catalog().where(F.col("run") != run).select(*KEY)
        clash = version_rows.select(*KEY).join(others, KEY).first()
        if clash is not None:
            raise VersionExists(f"{clash.model_name} {clash.model_version} is already published")

    def read_data(self, model_name: str, model_version: str, name: str) -> DataFrame:
        """A result table that was published with a version."""
        run = self.lookup(model_name, model_version).first().run
        return self.spark.read.parquet(f"{self.data_path(run)}/{name}")

    def load_model(self, model_name: str, model_version: str):
        """The fitted pipeline (encoder and model together) of a published version."""
        from pyspark.ml import PipelineModel

        row = self.lookup(model_name, model_version).select("run").first()
        path = f"{self.data_path(row.run)}/model"
        if not path_exists(self.spark, path):
            raise VersionNotFound(f"{model_name} {model_version} has no saved model")
        return PipelineModel.load(path)
