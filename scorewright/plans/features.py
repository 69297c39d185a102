"""Feature reports over ``credit_raw``: fitted statistics, encodings, catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright import layout
from scorewright.operators import contracts as ct
from scorewright.operators import features as fe
from scorewright.operators.drift import split_drift
from scorewright.operators.predictive_power import predictive_power
from scorewright.plans.accounts import split_accounts
from scorewright.tables import read_table
from scorewright.workspace import new_run_dir


#: The continuous features alone: scaling needs no categories.
SCALED = ct.FeatureContract("scaled", tuple(layout.CONTINUOUS), (), ())


def contract_from_tables(spark: SparkSession, tables: str, name: str = "credit_default"
                         ) -> ct.FeatureContract:
    return ct.FeatureContract.from_table(read_table(spark, tables, "feature_contracts"), name)


def fitted(spark: SparkSession, tables: str, contract: ct.FeatureContract = ct.CREDIT_DEFAULT
           ) -> tuple[DataFrame, fe.FeatureEncoder]:
    """Split rows with the contract's features, and an encoder fitted on their train rows."""
    rows, _ = split_accounts(spark, tables, contract.features)
    return rows, fe.fit_encoder(rows.where(F.col("split") == "train"), contract)


def scaler_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Mean and population sd of each continuous feature over train rows."""
    _, enc = fitted(spark, tables, SCALED)
    return fe.scaler_stats(enc, spark)


def standard_scale(spark: SparkSession, tables: str) -> DataFrame:
    """Continuous features standardised with train statistics, for every row."""
    rows, enc = fitted(spark, tables, SCALED)
    return rows.select("position", "split", *[enc.value(c).alias(c.source) for c in enc.columns])


def one_hot_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Category values seen in train per categorical feature, in encoding order."""
    rows, _ = split_accounts(spark, tables, layout.CATEGORICAL)
    found = fe.train_categories(rows.where(F.col("split") == "train"), layout.CATEGORICAL)
    return found.drop("text")


def one_hot_encode(spark: SparkSession, tables: str) -> DataFrame:
    """One 0/1 indicator per row and train category."""
    rows, enc = fitted(spark, tables)
    encoded = enc.encode(rows, keep=["position"])
    return fe.to_long(encoded, enc, ["position"], kinds=["categorical"]).select(
        "position", "feature", "value")


def ordinal_encode(spark: SparkSession, tables: str) -> DataFrame:
    """Repayment-status columns as their index in the levels -2..9 (else -1)."""
    rows, _ = split_accounts(spark, tables, layout.ORDINAL)
    enc = fe.FeatureEncoder("ordinal", "", [], [], list(layout.ORDINAL))
    return rows.select("position", "split", *[enc.value(c).alias(c.source) for c in enc.columns])


def preprocess(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The full encoded feature set of every row, one row per row and feature.

    The fitted encoding is saved in ``out`` (by default a fresh run folder) for later rows.
    """
    rows, enc = fitted(spark, tables, contract_from_tables(spark, tables))
    fe.save_encoder(enc, spark, out or new_run_dir(spark, "preprocess"))
    encoded = enc.encode(rows, keep=["position", "split"])
    return fe.to_long(encoded, enc, ["position", "split"])


def feature_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Order, name, kind and count of the encoded features and the contract version."""
    _, enc = fitted(spark, tables, contract_from_tables(spark, tables))
    return fe.catalog(enc, spark)


def split_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """How far each feature's distribution in validation and test is from that in train."""
    contract = contract_from_tables(spark, tables)
    rows, _ = split_accounts(spark, tables, contract.features)
    return split_drift(rows, contract)


def predictive_power_report(spark: SparkSession, tables: str) -> DataFrame:
    """How well each raw feature alone separates defaults from other accounts in train rows."""
    contract = contract_from_tables(spark, tables)
    rows, _ = split_accounts(spark, tables, [*contract.features, "y"])
    return predictive_power(rows.where(F.col("split") == "train"), contract)


def feature_bin_edges(spark: SparkSession, tables: str, bins: int = 255) -> DataFrame:
    """Approximate quantile edges of the continuous features over train rows."""
    rows, _ = split_accounts(spark, tables, layout.CONTINUOUS)
    return fe.bin_edges(rows.where(F.col("split") == "train"), layout.CONTINUOUS, bins)
