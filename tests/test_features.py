"""The long form of encoded features."""

from scorewright.operators import contracts as ct
from scorewright.operators import features as fe


def test_naming_features_moves_no_rows(spark):
    rows = spark.createDataFrame([(i, float(i % 3)) for i in range(30)], "position long, c double")
    enc = fe.fit_encoder(rows, ct.FeatureContract("t", (), ("c",), ()))
    long = fe.to_long(enc.encode(rows, ["position"]), enc, ["position"])
    assert long.where("value = 1").count() == 30 and long.count() == 90
    plan = long._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan
