"""What jobs store, refuse and keep beside the rows that they return."""

import dataclasses

import pytest

from scorewright import layout
from scorewright.operators import accounts as acc
from scorewright.plans import accounts, modeling


def test_merging_again_changes_nothing(spark, scratch):
    old = [(1, 1, "a"), (2, 1, "b")]
    new = [(2, 2, "c"), (3, 1, None), (1, 0, "late")]
    schema = "id int, loaded_at int, v string"
    acc.upsert_current(spark.createDataFrame(old, schema), scratch)
    for _ in range(2):
        got = acc.upsert_current(spark.createDataFrame(new, schema), scratch)
        assert sorted(map(tuple, got.collect())) == [(1, 1, "a"), (2, 2, "c"), (3, 1, None)]


def test_only_needed_columns_are_stored(spark, sf0001):
    rows, n = accounts.split_accounts(spark, sf0001, ["y"])
    stored = rows.inputFiles()[0].rsplit("/", 1)[0]
    assert set(spark.read.parquet(stored).columns) == {"y", "_part", "_row"} and rows.count() == n


def test_every_pattern_of_train_rows_is_a_feature(spark, sf0001):
    got = {r.model: r for r in modeling.train_pattern_job(spark, sf0001).collect()}
    rows = modeling.prepare(spark, sf0001).rows.where("split = 'train'").select(layout.ORDINAL).collect()
    patterns = {tuple(None if v is None or v != v else v for v in r) for r in rows}
    assert got["baseline_pattern"].n_features - got["baseline"].n_features == len(patterns)
