"""Physical plans: no Python in the hot path, no single-task window over rows."""

from scorewright.plans import accounts, evaluation


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_metrics_plan_is_jvm_only_and_distributed(spark, sf001):
    text = plan_text(evaluation.evaluate_classifier(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "SinglePartition" not in text


def test_validation_scans_once(spark, sf001):
    df = accounts.validation_gate(spark, sf001)
    text = plan_text(df)
    assert text.count("FileScan parquet") == 1


def test_positions_need_no_global_window(spark, sf001):
    text = plan_text(accounts.temporal_split(spark, sf001))
    assert "SinglePartition" not in text and "Window" not in text


def test_scan_prunes_columns(spark, sf001):
    text = plan_text(evaluation.score_quality_report(spark, sf001))
    assert "ReadSchema: struct<score_id:bigint,model_name:string,model_version:string,p:double>" \
        in text


def test_score_quality_does_not_expand_rows(spark, sf001):
    assert "Expand" not in plan_text(evaluation.score_quality_report(spark, sf001))


def test_brier_needs_no_ranking(spark, sf001):
    assert "Window" not in plan_text(evaluation.brier_score(spark, sf001))


def test_promotion_pairs_no_rows(spark, sf001):
    text = plan_text(evaluation.promotion_decision(spark, sf001))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
