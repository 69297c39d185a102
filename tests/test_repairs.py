"""Many categories, odd text in snapshots, infinite scores, folder tables, absent versions."""

import pytest
from scorewright.operators import evaluation as ev
from scorewright.plans import evaluation, modeling, streams
from scorewright.tables import read_table


def test_infinite_scores_rank_last_or_first(spark):
    rows = [("m", 1, float("inf")), ("m", 0, float("-inf")), ("m", 1, 0.5), ("m", 0, 0.25)]
    got = ev.evaluate(spark.createDataFrame(rows, "g string, y int, p double"), ["g"], row_id=None)
    assert got.first()["roc_auc"] == 1.0


def test_stream_reads_a_folder_of_part_files(spark, sf001, scratch):
    scores = read_table(spark, sf001, "model_scores")
    scores.repartition(3).write.parquet(f"{scratch}/model_scores.parquet")
    key = ["model_name", "model_version", "split"]
    got, want = (sorted((*[r[k] for k in key], round(r.roc_auc, 9)) for r in frame.collect()
                        if r.roc_auc is not None)
                 for frame in (streams.scores_stream_metrics(spark, scratch),
                               evaluation.evaluate_classifier(spark, sf001)))
    assert got == want


def test_scoring_needs_a_published_version(spark, sf0001):
    with pytest.raises(Exception, match="v99.never"):
        modeling.score_job(spark, sf0001, model_version="v99.never")
