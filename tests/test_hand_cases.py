"""Hand-sized cases whose answers follow from the definitions."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from scorewright.operators import accounts as acc
from scorewright.operators import contracts as ct
from scorewright.operators import evaluation as ev
from scorewright.operators import features as fe
from scorewright.operators import projection as pj
from scorewright.operators import registry as rg
from scorewright.operators import split as sp
from scorewright.operators.ordering import with_positions

NAN = float("nan")


def scored(spark, ys, ps, group="m"):
    rows = [(i, group, y, float(p)) for i, (y, p) in enumerate(zip(ys, ps))]
    return spark.createDataFrame(rows, "score_id long, model string, y int, p double")


def test_four_row_metrics(spark):
    r = ev.evaluate(scored(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8]), ["model"]).first()
    assert r.roc_auc == pytest.approx(0.75)
    assert r.pr_auc == pytest.approx(0.833333, abs=1e-6)
    assert r.brier_score == pytest.approx(0.158125)
    assert (r.n, r.positives) == (4, 2)


def test_all_tied_scores(spark):
    r = ev.evaluate(scored(spark, [0, 0, 0, 1], [0.5] * 4), ["model"]).first()
    assert (r.roc_auc, r.pr_auc, r.brier_score) == pytest.approx((0.5, 0.25, 0.25))


def test_one_class_gives_null_auc(spark):
    r = ev.evaluate(scored(spark, [1, 1], [0.2, 0.9]), ["model"]).first()
    assert r.roc_auc is None and r.pr_auc == pytest.approx(1.0)
    r = ev.evaluate(scored(spark, [0, 0], [0.2, 0.9]), ["model"]).first()
    assert r.roc_auc is None and r.pr_auc is None


def test_copies_and_missing_scores_are_left_out(spark):
    rows = [(1, "m", 1, 0.9), (1, "m", 1, 0.9), (2, "m", 0, 0.1), (3, "m", 1, None),
            (4, "m", 0, NAN)]
    df = spark.createDataFrame(rows, "score_id long, model string, y int, p double")
    r = ev.evaluate(df, ["model"]).first()
    assert (r.n, r.positives, r.roc_auc) == (2, 1, 1.0)
    q = ev.score_quality(df, ["model"]).first()
    assert (q.rows, q.copies, q.null_p, q.nan_p, q.distinct_scores) == (5, 1, 1, 1, 2)


def test_auc_equals_pairwise_count(spark):
    import random
    rnd = random.Random(7)
    ys = [rnd.randint(0, 1) for _ in range(300)]
    ps = [round(rnd.random(), 2) for _ in range(300)]  # heavy ties
    pos = [p for y, p in zip(ys, ps) if y == 1]
    neg = [p for y, p in zip(ys, ps) if y == 0]
    pairs = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    r = ev.evaluate(scored(spark, ys, ps), ["model"]).first()
    assert r.roc_auc == pytest.approx(pairs / (len(pos) * len(neg)))
    approx = ev.roc_auc_binned(scored(spark, ys, ps), ["model"]).first().roc_auc_approx
    assert approx == pytest.approx(r.roc_auc, abs=1e-3)


def test_calibration_bins(spark):
    ps = [0, 0.1, 0.2, 0.3, 0.35, 0.5, 1]
    out = ev.calibration(scored(spark, [0] * 7, ps), ["model"]).orderBy("bin").collect()
    assert [r.bin for r in out] == [0, 1, 2, 3, 4, 9]
    assert out[0].n == 2


def test_promotion_rule_edges(spark):
    rows = [("base", 0.70, 0.5, 0.2), ("up", 0.705, 0.51, 0.2),
            ("short", 0.70 + 0.0049, 0.6, 0.2), ("flat_pr", 0.8, 0.5, 0.2),
            ("nan", NAN, 0.6, 0.2), ("null", None, 0.6, 0.2)]
    m = spark.createDataFrame(rows, "model string, roc_auc double, pr_auc double, "
                                    "brier_score double")
    got = {r.model: r.promoted for r in
           ev.promotion_decision(m, ["model"], {"model": "base"}).collect()}
    assert got == {"up": True, "short": False, "flat_pr": False, "nan": False, "null": False}
    rows = [("base", 0.81, 0.5, 0.2), ("c", 0.815, 0.6, 0.2)]
    m = spark.createDataFrame(rows, "model string, roc_auc double, pr_auc double, "
                                    "brier_score double")
    assert ev.promotion_decision(m, ["model"], {"model": "base"}).first().promoted is False


@pytest.mark.parametrize("n,expected", [(0, (0, 0, 0)), (1, (0, 0, 1)), (7, (4, 1, 2)),
                                        (10, (7, 1, 2)), (90, (62, 13, 15))])
def test_split_sizes(spark, n, expected):
    rows = [(float(i), "1" if i % 3 == 0 else "0") for i in range(n)]
    df = spark.createDataFrame(rows, "id double, y string")
    out, total = sp.temporal_split(df)
    counts = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    assert total == n
    assert tuple(counts.get(s, 0) for s in ("train", "validation", "test")) == expected
    assert sp.split_bounds(30000) == (21000, 25500)


def test_split_is_ordered_and_complete(spark):
    rows = [(float(i % 17), f"{i}") for i in range(200)]
    df = spark.createDataFrame(rows, "id double, y string").repartition(7)
    out, n = sp.temporal_split(df)
    got = sorted((r.position, r.id) for r in out.collect())
    assert [p for p, _ in got] == list(range(200))
    assert [i for _, i in got] == sorted(i for i, _ in rows)


def test_positions_with_hot_key_and_copies(spark):
    rows = [(1.0, "a")] * 500 + [(float(i), "b") for i in range(300)] + [(None, "c")] * 5
    df = spark.createDataFrame(rows, "k double, v string")
    out, n = with_positions(df, ["k"], "position", partitions=6)
    got = out.orderBy("position").collect()
    assert n == 805 and [r.position for r in got] == list(range(805))
    keys = [r.k for r in got]
    assert keys[:-5] == sorted(k for k, _ in rows if k is not None) and keys[-5:] == [None] * 5


def feature_list(enc, spark):
    return [r.feature for r in fe.feature_names(enc, spark).orderBy("feature_index").collect()]


def encoded_rows(enc, df):
    """The features of each row, as a list in their order."""
    keyed = enc.encode(df.coalesce(1).withColumn("n", F.monotonically_increasing_id()), ["n"])
    rows = {}
    for r in fe.to_long(keyed, enc, ["n"]).orderBy("n", "feature_index").collect():
        rows.setdefault(r.n, []).append(r.value)
    return [rows[n] for n in sorted(rows)]


def test_scaling_and_encodings(spark):
    train = spark.createDataFrame([(1.0, 1.0, 10.0), (2.0, 2.0, 1.0), (3.0, NAN, 2.0)],
                                  "a double, b double, c double")
    contract = ct.FeatureContract("t", ("a",), ("c",), ("b",))
    enc = fe.fit_encoder(train, contract, levels=[-2.0 + i for i in range(12)])
    assert enc.scales["a"] == pytest.approx(math.sqrt(2 / 3))
    assert enc.sizes == {"c": 3}
    apply = spark.createDataFrame([(1.0, -2.0, 2.0), (3.0, 10.0, 99.0), (None, 1.5, None)],
                                  "a double, b double, c double")
    out = encoded_rows(enc, apply)
    assert out[0][0] == pytest.approx(-1.224745, abs=1e-6)
    assert out[0][1:] == [0.0, 1.0, 0.0, 0.0]
    assert out[1][1:] == [0.0, 0.0, 0.0, -1.0]
    assert out[2][0] is None and out[2][1:] == [0.0, 0.0, 0.0, -1.0]
    const = fe.fit_encoder(spark.createDataFrame([(5.0,), (5.0,)], "a double"),
                           ct.FeatureContract("k", ("a",), (), ()))
    assert const.scales["a"] == 1.0
    assert feature_list(enc, spark) == ["a", "c_1.0", "c_2.0", "c_10.0", "b"]
    vectors = [r.features.toArray().tolist() for r in enc.vectors(apply).collect()]
    assert vectors == [[0.0 if v is None else v for v in row] for row in out]


def test_missing_category_gets_last_indicator(spark):
    train = spark.createDataFrame([(2.0,), (None,), (1.0,)], "c double")
    enc = fe.fit_encoder(train, ct.FeatureContract("k", (), ("c",), ()))
    assert feature_list(enc, spark) == ["c_1.0", "c_2.0", "c_nan"]
    assert encoded_rows(enc, spark.createDataFrame([(NAN,)], "c double")) == [[0.0, 0.0, 1.0]]


def test_text_categories(spark):
    train = spark.createDataFrame([("b",), (None,), ("nan",), ("a",)], "c string")
    enc = fe.fit_encoder(train, ct.FeatureContract("k", (), ("c",), ()))
    assert feature_list(enc, spark) == ["c_a", "c_b", "c_nan", "c_nan"]
    rows = spark.createDataFrame([("nan",), (None,), ("z",)], "c string")
    assert encoded_rows(enc, rows) == [[0, 0, 1, 0], [0, 0, 0, 1], [0, 0, 0, 0]]


def test_contract_version_and_problems():
    assert ct.CREDIT_DEFAULT.version == "968ad9f7c1c9"
    bad = ct.FeatureContract("x", ("AGE", "y"), (), ("AGE",), ("y",))
    assert set(bad.problems()) == {("AGE", "overlap"), ("y", "overlap"), ("y", "label_feature")}
    with pytest.raises(ValueError):
        bad.validate()


def test_required_columns_order():
    cols = ["id"] + [f"x{i}" for i in range(1, 24) if i != 7]
    assert pj.missing_columns(cols) == [(1, "target", "y"), (2, "feature", "x7")]
    assert pj.missing_columns(["X1", "y", "id"])[0] == (1, "feature", "x1")


def test_label_extract(spark):
    df = spark.createDataFrame([(" 1",), ("0",), (None,)], "y string")
    assert [r[0] for r in df.select(pj.label_as_int()).collect()] == [1, 0, None]
    with pytest.raises(Exception):
        spark.createDataFrame([("yes",)], "y string").select(pj.label_as_int()).collect()


def test_current_rows_is_order_free(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1.0, 5.0, t), (1.0, 6.0, t + dt.timedelta(days=1)), (2.0, 7.0, t), (2.0, 7.0, t)]
    df = spark.createDataFrame(rows, "id double, x1 double, loaded_at timestamp")
    once = sorted(tuple(r) for r in acc.current_rows(df).collect())
    again = sorted(tuple(r) for r in acc.merge_current(acc.current_rows(df),
                                                        df.orderBy(F.rand(1))).collect())
    assert once == again == [(1.0, 6.0, t + dt.timedelta(days=1)), (2.0, 7.0, t)]
    dup = {r.id: (r.rows, r.distinct_rows) for r in acc.duplicate_ids(df).collect()}
    assert dup == {1.0: (2, 2), 2.0: (2, 1)}


def test_registry_write_once(spark, scratch):
    t = dt.datetime(2024, 1, 1)
    hp = [("max_depth", "5")]
    reqs = [(1, "m", "v1.2.0", t, "src", 10, "abc", 33, hp, None, None, None),
            (2, "m", "v1.10.0", t + dt.timedelta(hours=1), "src", 10, "abc", 33, hp, None,
             None, None),
            (3, "m", "v1.2.0", t + dt.timedelta(hours=2), "src", 11, "abc", 33, hp, None,
             None, None)]
    schema = ("request_id long, model_name string, model_version string, "
              "requested_at timestamp_ntz, training_source string, training_end_index long, "
              "feature_version string, n_features int, "
              "hyperparameters array<struct<name:string,value:string>>, "
              "baseline_version string, roc_auc_delta double, pr_auc_delta double")
    df = spark.createDataFrame(reqs, schema)
    reg = rg.Registry(spark, scratch)
    status = {r.request_id: r.status for r in reg.register(df).collect()}
    assert status == {1: "published", 2: "published", 3: "refused"}
    again = {r.request_id: r.status for r in reg.register(df).collect()}
    assert again == status
    assert [r.model_version for r in rg.listing(reg.catalog()).orderBy("rank").collect()] == \
        ["v1.10.0", "v1.2.0"]
    with pytest.raises(rg.VersionExists):
        reg.publish(reg.catalog().drop("run").where(F.col("request_id") == 1))
    with pytest.raises(rg.VersionNotFound):
        reg.lookup("m", "v9")
    assert rg.rejections(df, rg.first_requests(df)).first().same_content is False
