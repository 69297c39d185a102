"""Streams over several arrivals and a restart equal the batch results."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from scorewright.operators import evaluation as ev
from scorewright.operators import registry as rg
from scorewright.streaming import jobs


def arrive(df, folder, name, part):
    """Drop one whole Parquet file into a local landing folder."""
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(local, exist_ok=True)
    target = os.path.join(local, f"{name}_{part:03d}.parquet")
    assert not os.path.exists(target)
    pq.write_table(df.toArrow(), target)


def split_in_parts(df, parts):
    tagged = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    return [tagged.where(F.col("_part") == i).drop("_part") for i in range(parts)]


def rows_of(df, keys):
    return sorted(tuple(r) for r in df.select(*keys).collect())


def test_score_stream_with_copies_across_batches_and_restart(spark, sf001, scratch):
    scores = spark.read.parquet(f"{sf001}/model_scores.parquet")
    parts = split_in_parts(scores, 3)
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    arrive(parts[0], landing, "model_scores", 0)
    arrive(parts[1].unionByName(parts[0].limit(50)), landing, "model_scores", 1)
    jobs.scores_stream_metrics(spark, landing, out)
    # restart from the checkpoint: new files arrive, old ones are not read again
    arrive(parts[2].unionByName(parts[1].limit(50)), landing, "model_scores", 2)
    got = jobs.scores_stream_metrics(spark, landing, out)
    want = ev.evaluate(scores, jobs.GROUP)
    cols = [*jobs.GROUP, "n", "positives"]
    assert rows_of(got, cols) == rows_of(want, cols)
    g = {tuple(r[:3]): r for r in got.collect()}
    for r in want.collect():
        a, b = g[tuple(r[:3])], r
        for m in ("roc_auc", "pr_auc", "brier_score"):
            assert (a[m] is None and b[m] is None) or abs(a[m] - b[m]) < 1e-9


def test_registry_stream_never_replaces_a_version(spark, sf001, scratch):
    reqs = spark.read.parquet(f"{sf001}/registry_requests.parquet")
    ordered = [r for r in reqs.orderBy("requested_at", "request_id").collect()]
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    half = len(ordered) // 2
    for i, chunk in enumerate((ordered[:half], ordered[half:])):
        arrive(spark.createDataFrame(chunk, reqs.schema), landing, "registry_requests", i)
        got = jobs.registry_stream_publish(spark, landing, out)
    want = rg.statuses(reqs, rg.first_requests(reqs))
    cols = ["request_id", "model_name", "model_version", "status"]
    assert rows_of(got, cols) == rows_of(want, cols)


def test_replayed_batch_is_written_once_and_unfinished_attempts_are_skipped(spark, scratch):
    folder = f"{scratch}/table"
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    jobs.write_batch_once(first, folder, 0)
    jobs.write_batch_once(first, folder, 0)
    jobs.write_batch_once(spark.createDataFrame([(3, "c")], "k int, v string"), folder, 1)
    # an attempt that stopped before its commit: data but no _SUCCESS marker
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    stale = os.path.join(local, "batch=2", "attempt=stopped")
    os.makedirs(stale)
    pq.write_table(spark.createDataFrame([(9, "z")], "k int, v string").toArrow(),
                   os.path.join(stale, "part-0.parquet"))
    got = sorted(tuple(r) for r in jobs.read_batches(spark, folder).collect())
    assert got == [(1, "a", 0), (2, "b", 0), (3, "c", 1)]
    assert len(os.listdir(os.path.join(local, "batch=0"))) == 1
