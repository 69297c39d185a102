"""Training, comparison, publication and scoring as one chain."""

import pytest

from scorewright.operators import features as fe
from scorewright.plans import features


def test_a_saved_encoding_encodes_alike(spark, sf0001, scratch):
    features.preprocess(spark, sf0001, scratch)
    _, enc = features.fitted(spark, sf0001, features.contract_from_tables(spark, sf0001))
    assert fe.load_encoder(spark, scratch) == enc
