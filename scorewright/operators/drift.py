"""How far the distribution of each feature moves between the train rows and later splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.functions.expressions import clean_double
from scorewright.layout import SPLITS
from scorewright.operators.contracts import FeatureContract
from scorewright.operators.evaluation import running_totals, score_edges
from scorewright.workspace import stored


def split_drift(rows: DataFrame, contract: FeatureContract) -> DataFrame:
    """Distance of every feature's values in validation and test from those in train.

    For continuous and ordinal columns the distance is the greatest difference between the two
    shares of values up to any value (Kolmogorov-Smirnov); for categorical ones half the sum of
    the differences of each value's shares (total variation). Null and NaN are missing and count
    in ``missing_change`` only. One row per feature and split, also for an empty split.

    Rows are first reduced to counts per distinct value, which one task never ranks as a whole.
    """
    kinds = {**dict.fromkeys(contract.continuous, "continuous"),
             **dict.fromkeys(contract.categorical, "categorical"),
             **dict.fromkeys(contract.ordinal, "ordinal")}
    train, *later = SPLITS
    cells = F.array(*[F.struct(F.lit(c).alias("column"), clean_double(F.col(c).cast("double"))
                               .alias("value")) for c in kinds])
    counts = stored(rows.select("split", F.inline(cells)).groupBy("column", "value").agg(
        *[F.count_if(F.col("split") == s).alias(s) for s in SPLITS]), "split-drift")
    sides = F.array(*[F.struct(F.lit(s).alias("split"), F.col(train).cast("double").alias("pos"),
                               F.col(s).cast("double").alias("neg")) for s in later])
    pairs = counts.select("column", "value", F.inline(sides))
    given = F.col("value").isNotNull()
    totals = pairs.groupBy("column", "split").agg(
        F.sum("pos").alias("all_train"), F.sum("neg").alias("all_split"),
        F.sum(F.when(given, F.col("pos"))).alias("n_train"),
        F.sum(F.when(given, F.col("neg"))).alias("n_split"))
    key = ["column", "split"]
    values = counts.where(given)
    ranked = running_totals(pairs.where(given), key, "value", score_edges(values, "value"))

    def apart(a: str, b: str):
        return F.abs(F.try_divide(F.col(a), F.col("n_train")) - F.try_divide(F.col(b), F.col("n_split")))

    found = ranked.join(totals, key).groupBy(*key).agg(
        F.max(apart("tp", "fp")).alias("steps"), (F.sum(apart("pos", "neg")) / 2).alias("shares"))
    wanted = rows.sparkSession.createDataFrame(
        [(c, s, kind) for c, kind in kinds.items() for s in later],
        "column string, split string, kind string")
    distance = F.when(F.col("kind") == "categorical", F.col("shares")).otherwise(F.col("steps"))
    n_train, n_split = (F.coalesce(c, F.lit(0.0)) for c in ("n_train", "n_split"))
    return wanted.join(totals, key, "left").join(found, key, "left").select(
        *key, "kind", n_split.cast("long").alias("n"), distance.alias("distance"),
        (F.try_divide(F.col("all_split") - n_split, F.col("all_split"))
         - F.try_divide(F.col("all_train") - n_train, F.col("all_train"))).alias("missing_change"))
