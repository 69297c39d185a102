"""Feature, training and scoring jobs over ``credit_raw`` and ``feature_contracts``.

Jobs write their results under the shared checkpoint folder and return lazy
DataFrames that read back what was written, so a returned result does not
recompute training.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright import layout
from scorewright.operators import boosting as bo
from scorewright.operators import evaluation as ev
from scorewright.operators import features as fe
from scorewright.operators import projection as pj
from scorewright.operators import registry as rg
from scorewright.operators import split as sp
from scorewright.operators import training as tr
from scorewright.plans import trained
from scorewright.plans.accounts import semantic_accounts, split_accounts
from scorewright.plans.features import contract_from_tables
from scorewright.plans.records import compare_models_job
from scorewright.sources import snapshots as snap
from scorewright.workspace import new_run_dir

METRIC_COLUMNS = ["model", "roc_auc", "pr_auc", "brier_score"]
#: What a published version holds of its evaluation.
RESULTS = ("model_name string, model_version string, roc_auc double, pr_auc double, "
           "brier_score double, promoted boolean")


@dataclass
class Prepared:
    """Split rows with an integer label, the fitted encoder and the train end index."""

    rows: DataFrame
    encoder: fe.FeatureEncoder
    n_rows: int
    train_end: int


def prepare(spark: SparkSession, tables: str, contract: str = "credit_default") -> Prepared:
    """Split the account table in time order and fit the encoding on train rows."""
    rows, n = split_accounts(spark, tables)
    enc = fe.fit_encoder(rows.where(F.col("split") == "train"),
                         contract_from_tables(spark, tables, contract))
    rows = rows.withColumn("label", pj.label_as_int())
    # Positions are gap-free, so the train rows are exactly positions [0, a).
    train_end, _ = sp.split_bounds(n)
    return Prepared(rows, enc, n, train_end)


def train_rows(p: Prepared) -> DataFrame:
    return p.rows.where((F.col("split") == "train") & F.col("label").isNotNull())


def store_results(spark: SparkSession, name: str, model: PipelineModel, p: Prepared,
                  hyperparameters: dict, split: str = "validation") -> str:
    """Score one split once and write the model, its metrics, calibration and record to a
    fresh run folder, which is returned. Earlier runs are never touched."""
    base = new_run_dir(spark, f"train-{name}")
    rows = p.rows.where((F.col("split") == split) & F.col("label").isNotNull())
    scored = (tr.score(model, rows, ["position", "label"])
              .select(F.lit(name).alias("model"), "position", F.col("label").alias("y"), "p")
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        metrics = ev.evaluate(scored, ["model"], row_id=None).select(*METRIC_COLUMNS)
        calibration = ev.calibration(scored, ["model"], row_id=None)
        model.write().save(f"{base}/model")
        metrics.write.mode("errorifexists").parquet(f"{base}/metrics")
        calibration.write.mode("errorifexists").parquet(f"{base}/calibration")
    finally:
        scored.unpersist()
    trained.write_record(spark, base, name, split, p.train_end, p.encoder.version,
                         p.encoder.n_features, hyperparameters)
    return base


def evaluate_and_store(spark: SparkSession, tables: str, name: str, model: PipelineModel,
                       p: Prepared, hyperparameters: dict) -> DataFrame:
    """Store a model with its validation results as the current one of its name."""
    base = store_results(spark, name, model, p, hyperparameters)
    trained.make_current(spark, tables, name, base)
    return spark.read.parquet(f"{base}/metrics")


def build_features_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Fit the encoding on train rows, encode every split, and write the encoder,
    the encoded features per split and the feature catalog. Returns the
    encoded features, one row per account row and feature."""
    out = out or new_run_dir(spark, "features")
    p = prepare(spark, tables)
    enc = p.encoder
    fe.save_encoder(enc, spark, out)
    fe.catalog(enc, spark).write.mode("errorifexists").parquet(f"{out}/catalog")
    encoded = enc.encode(p.rows, keep=["position", "split", "label"])
    snap.write_features(encoded, f"{out}/features")
    stored = spark.read.parquet(f"{out}/features")
    return fe.to_long(stored, enc, ["position", "split"])


def feature_snapshot(spark: SparkSession, tables: str, split: str = "train") -> DataFrame:
    """Write encoded features partitioned by split and read one split back."""
    out = new_run_dir(spark, "feature-snapshot")
    p = prepare(spark, tables)
    snap.write_features(p.encoder.encode(p.rows, keep=["position", "split", "label"]),
                        f"{out}/features")
    back = snap.read_features(spark, f"{out}/features", split)
    return fe.to_long(back.withColumnRenamed("label", "y"), p.encoder,
                      ["position", "split", "y"]).select(
        "position", "split", "y", "feature_index", "value")


def balanced_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Class weights that balance the labels of the train rows."""
    rows, _ = split_accounts(spark, tables, ["y"])
    labelled = rows.where(F.col("split") == "train").select(pj.label_as_int().alias("label"))
    return tr.balanced_weights(labelled)


def train_logistic(spark: SparkSession, tables: str) -> DataFrame:
    """Coefficients of the class-balanced L2 logistic regression (intercept at -1)."""
    p = prepare(spark, tables)
    model = tr.fit_logistic(train_rows(p), p.encoder)
    return tr.logistic_coefficients(model, p.encoder, spark)


def batch_score(spark: SparkSession, tables: str) -> DataFrame:
    """Probability of default for every account row from the fitted logistic model."""
    p = prepare(spark, tables)
    model = tr.fit_logistic(train_rows(p), p.encoder)
    return tr.score(model, p.rows, ["position", "split"])


def train_boosted_depth(spark: SparkSession, tables: str) -> DataFrame:
    """Feature importances of depth-limited boosted trees (300 trees, depth 5)."""
    p = prepare(spark, tables)
    model = tr.fit_boosted(train_rows(p), p.encoder, bo.DEPTH_LIMITED)
    return tr.tree_importances(model, p.encoder, spark)


def train_boosted_leaves(spark: SparkSession, tables: str,
                         settings: bo.BoostedSettings = bo.LEAF_LIMITED) -> DataFrame:
    """How often leaf-limited boosted trees (at most 31 leaves, 20 rows per leaf) split on each
    feature. The trees are kept for scoring in a fresh run folder."""
    p = prepare(spark, tables)
    model = tr.fit_boosted(train_rows(p), p.encoder, settings)
    model.write().save(f"{new_run_dir(spark, 'boosted-leaves')}/model")
    return tr.tree_split_counts(model, p.encoder, spark)


PATTERN = "PAY_PATTERN"


def with_repayment_pattern(rows: DataFrame) -> DataFrame:
    """Add an account's six repayment statuses as one text, missing ones alike."""
    values = [F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None)).cast("string"), F.lit("?"))
              for c in layout.ORDINAL]
    return rows.withColumn(PATTERN, F.concat_ws(",", *values))


def train_pattern_job(spark: SparkSession, tables: str) -> DataFrame:
    """Whether the repayment pattern of six months, as one category, improves the baseline.

    Trains the baseline twice, the second time with an indicator for every pattern that train
    rows have, and stores both models. One row per model: model, n_features and its validation
    metrics. There may be as many patterns as accounts; they never reach the driver.
    """
    contract = contract_from_tables(spark, tables)
    p = prepare(spark, tables)
    rows = with_repayment_pattern(p.rows)
    wider = replace(contract, name="credit_pattern", categorical=(*contract.categorical, PATTERN))
    encoder = fe.fit_encoder(rows.where(F.col("split") == "train"), wider)
    settings, results = tr.LogisticSettings(), None
    for name, given in (("baseline", p), ("baseline_pattern", replace(p, rows=rows, encoder=encoder))):
        model = tr.fit_logistic(train_rows(given), given.encoder, settings)
        folder = store_results(spark, name, model, given, asdict(settings))
        found = spark.read.parquet(f"{folder}/metrics").select(
            "model", F.lit(given.encoder.n_features).cast("long").alias("n_features"), *METRIC_COLUMNS[1:])
        results = found if results is None else results.union(found)
    return results


def train_baseline_job(spark: SparkSession, tables: str, prepared: Prepared | None = None
                       ) -> DataFrame:
    """Train the weighted logistic baseline, evaluate it on validation and store
    model, metrics and calibration as its current result.

    Jobs that train on the same tables can share what ``prepare`` returns.
    """
    p = prepared or prepare(spark, tables)
    settings = tr.LogisticSettings()
    model = tr.fit_logistic(train_rows(p), p.encoder, settings)
    return evaluate_and_store(spark, tables, "baseline", model, p, asdict(settings))


TREE_ALGORITHMS = {"depth": ("boosted_depth", bo.DEPTH_LIMITED),
                   "leaves": ("boosted_leaves", bo.LEAF_LIMITED)}


def train_tree_job(spark: SparkSession, tables: str, algorithm: str = "depth",
                   prepared: Prepared | None = None, n_trees: int | None = None) -> DataFrame:
    """Train boosted trees (``depth`` or ``leaves``), evaluate them on validation and store
    them as the current result of ``boosted_depth`` or ``boosted_leaves``."""
    if algorithm not in TREE_ALGORITHMS:
        raise ValueError(f"algorithm must be one of {sorted(TREE_ALGORITHMS)}")
    name, settings = TREE_ALGORITHMS[algorithm]
    settings = replace(settings, n_trees=n_trees or settings.n_trees)
    p = prepared or prepare(spark, tables)
    model = tr.fit_boosted(train_rows(p), p.encoder, settings)
    return evaluate_and_store(spark, tables, name, model, p, asdict(settings))


def tune_tree_job(spark: SparkSession, tables: str,
                  settings: Sequence[tuple[int, int]] = ((31, 20), (31, 50)),
                  n_trees: int = bo.LEAF_LIMITED.n_trees) -> DataFrame:
    """Train leaf-limited trees for every pair of (leaves per tree, least rows per leaf) and
    keep those with the best ROC AUC on validation as the current ``boosted_leaves``.

    Ties go to fewer leaves, then to more rows per leaf. Where no setting has a defined
    ROC AUC, none is chosen and the current model stays.
    """
    p = prepare(spark, tables)
    tried = []
    for leaves, least in sorted(set(settings)):
        chosen = replace(bo.LEAF_LIMITED, max_leaves=leaves, min_leaf_rows=least, n_trees=n_trees)
        model = tr.fit_boosted(train_rows(p), p.encoder, chosen)
        folder = store_results(spark, "boosted_leaves", model, p, asdict(chosen))
        r = spark.read.parquet(f"{folder}/record").first()
        tried.append((folder, leaves, least, r.roc_auc, r.pr_auc, r.brier_score))
    best = min((t for t in tried if t[3] is not None),
               key=lambda t: (-t[3], t[1], -t[2]), default=None)
    if best is not None:
        trained.make_current(spark, tables, "boosted_leaves", best[0])
    return spark.createDataFrame(
        [(*t[1:], t is best) for t in tried],
        "num_leaves int, min_child_samples int, roc_auc double, pr_auc double, "
        "brier_score double, chosen boolean")


def release_trained_job(spark: SparkSession, tables: str, version: str = "v1.0.0",
                        registry_root: str | None = None) -> DataFrame:
    """Publish the current baseline and boosted trees as ``version``, without training again.

    Only a model that has no stored result yet is trained first. See ``release``.
    """
    jobs = {"baseline": train_baseline_job}
    jobs.update({name: partial(train_tree_job, algorithm=a)
                 for a, (name, _) in TREE_ALGORITHMS.items()})
    absent = [n for n in jobs if not trained.is_trained(spark, tables, n)]
    prepared = prepare(spark, tables) if absent else None
    for name in absent:
        jobs[name](spark, tables, prepared=prepared)
    return release(spark, tables, list(jobs), version, registry_root)


def release(spark: SparkSession, tables: str, names: Sequence[str], version: str,
            registry_root: str | None = None) -> DataFrame:
    """Publish the current results of the named models, and read them back from the registry.

    A version holds the model with its encoder, its metrics, its comparison with the baseline
    and its calibration. A model never trained and a version that exists are errors.
    """
    records = trained.current_records(spark, tables, names)
    verdicts = {v.model_name: v for v in compare_models_job(spark, tables, records=records).collect()}
    registry = rg.Registry(spark, registry_root or new_run_dir(spark, "registry"))
    runs = []
    for r in records.collect():
        v = verdicts.get(r.model_name)
        deltas = (None, None) if v is None else (v.auc_gain, v.pr_gain)
        lineage = spark.createDataFrame(
            [(r.model_name, version, None, r.written_at, "credit_raw", r.training_end_index,
              r.feature_version, r.n_features, r.hyperparameters,
              None if v is None else version, *deltas)], rg.LINEAGE_SCHEMA)
        results = spark.createDataFrame(
            [(r.model_name, version, r.roc_auc, r.pr_auc, r.brier_score,
              None if v is None else v.promoted)], RESULTS)
        runs.append(registry.publish(lineage, PipelineModel.load(f"{r.path}/model"), {
            "metrics": results, "calibration": spark.read.parquet(f"{r.path}/calibration")}))
    metrics = spark.read.schema(RESULTS).parquet(*[f"{registry.data_path(r)}/metrics" for r in runs])
    return registry.catalog().join(metrics, rg.KEY).select(
        *rg.KEY, "training_source", "training_end_index", "feature_version", "n_features",
        "roc_auc", "pr_auc", "brier_score", "roc_auc_delta", "pr_auc_delta", "promoted")


def lineage_row(spark: SparkSession, name: str, version: str, p: Prepared, source: str,
                hyperparameters: dict, registered_at: _dt.datetime | None = None,
                baseline: tuple[str, float, float] | None = None) -> DataFrame:
    """The lineage record of a trained model version."""
    when = registered_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    hp = [(k, str(v)) for k, v in hyperparameters.items()]
    base_v, d_auc, d_pr = baseline or (None, None, None)
    return spark.createDataFrame(
        [(name, version, None, when, source, p.train_end, p.encoder.version,
          p.encoder.n_features, hp, base_v, d_auc, d_pr)], rg.LINEAGE_SCHEMA)


def publish_baseline(spark: SparkSession, tables: str, registry: rg.Registry,
                     version: str = "v1.0.0") -> tuple[Prepared, PipelineModel]:
    """Train the logistic baseline and publish it with its encoder as ``version``."""
    p = prepare(spark, tables)
    settings = tr.LogisticSettings()
    model = tr.fit_logistic(train_rows(p), p.encoder, settings)
    registry.publish(lineage_row(spark, "baseline", version, p, "credit_raw",
                                 asdict(settings)), model)
    return p, model


def score_job(spark: SparkSession, tables: str, model_name: str = "baseline",
              model_version: str = "v1.0.0", registry_root: str | None = None) -> DataFrame:
    """Score every raw account row with a pinned published version and its encoder.

    Without a registry folder, a fresh registry is made and the baseline is trained and
    published into it first, as v1.0.0 and no other version. A version that was never
    published is an error.
    """
    if registry_root is None:
        registry = rg.Registry(spark, new_run_dir(spark, "registry"))
        publish_baseline(spark, tables, registry)
    else:
        registry = rg.Registry(spark, registry_root)
    model = registry.load_model(model_name, model_version)
    return tr.score(model, semantic_accounts(spark, tables), ["id", "loaded_at"])


def score_with_version(spark: SparkSession, tables: str, tolerance: float = 1e-9) -> DataFrame:
    """Score validation rows with a saved and reloaded version, checking that the
    scores equal those of the model before it was saved."""
    registry = rg.Registry(spark, new_run_dir(spark, "registry"))
    p, model = publish_baseline(spark, tables, registry)
    validation = p.rows.where(F.col("split") == "validation")
    before = tr.score(model, validation, ["position"]).withColumnRenamed("p", "_before")
    loaded = registry.load_model("baseline", "v1.0.0")
    after = tr.score(loaded, validation.drop("label"), ["position"])
    diff = after.join(before, "position").agg(
        F.max(F.abs(F.col("p") - F.col("_before"))
              / F.greatest(F.abs(F.col("_before")), F.lit(1e-300))).alias("d")).first().d
    if diff is not None and diff > tolerance:
        raise RuntimeError(f"saved model scores differ by a relative {diff}")
    return after
