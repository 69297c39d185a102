"""The corpus pipeline from documents to the mix, stage by stage."""

import os

import corpus_pipeline
from scorewright.tables import read_table


def test_every_stage_takes_effect(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001)
        counts.append(docs.count())
        if name != "source mix":
            assert docs.columns == columns
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] == counts[5] > counts[0] / 2


def test_odd_documents(spark, data_root):
    assert corpus_pipeline.run(spark, os.path.join(data_root, "odd")).count() > 500
