"""How well each feature alone separates positive from negative rows, by binned shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.functions.expressions import clean_double
from scorewright.operators.contracts import FeatureContract
from scorewright.operators.evaluation import running_totals, score_edges
from scorewright.workspace import stored

#: The share of a class that has no rows in a bin, so that the bin's weight is finite.
NO_SHARE = 0.0001


def predictive_power(rows: DataFrame, contract: FeatureContract, label: str = "y",
                     bins: int = 10) -> DataFrame:
    """Weight of evidence of each bin of every feature, and the feature's information value.

    Continuous columns are cut into ``bins`` runs of about as many rows, equal values together.
    In other columns each value is a bin, in ascending order. Null and NaN form bin -1. Rows
    without a label don't count. Weight and information value are null if a class is absent.

    Rows are first reduced to counts per distinct value, which one task never ranks as a whole.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.lit(c in contract.continuous).alias("cut"),
                               clean_double(F.col(c).cast("double")).alias("value"))
                      for c in contract.features])
    y = F.col(label).cast("double")
    counts = stored(rows.where(y.isNotNull()).select(y.alias("_y"), F.inline(cells))
                    .groupBy("column", "cut", "value").agg(
                        F.count("*").alias("rows"), F.sum("_y").cast("long").alias("positives")),
                    "predictive-power")
    # A value's place: the rows before it in a column to cut, else the distinct values before it.
    values = counts.where(F.col("value").isNotNull()).withColumn(
        "pos", F.when(F.col("cut"), F.col("rows")).otherwise(1).cast("double")).withColumn(
        "neg", F.lit(0.0))
    whole = values.groupBy("column").agg(F.sum("pos").alias("whole"))
    before = F.col("whole") - F.col("tp")
    place = F.when(F.col("cut"), F.floor(before * bins / F.col("whole"))).otherwise(before)
    placed = running_totals(values, ["column"], "value", score_edges(values, "value")).join(
        whole, "column").select("column", place.cast("int").alias("bin"), "value", "rows", "positives")
    missing = counts.where(F.col("value").isNull()).select(
        "column", F.lit(-1).alias("bin"), "value", "rows", "positives")
    found = placed.unionByName(missing).groupBy("column", "bin").agg(
        F.min("value").alias("low"), F.max("value").alias("high"), F.sum("rows").alias("rows"),
        F.sum("positives").alias("positives"))

    totals = counts.groupBy("column").agg(F.sum("positives").alias("_p"),
                                          (F.sum("rows") - F.sum("positives")).alias("_n"))

    def share(part, of: str):
        found = F.try_divide(part, F.col(of))
        return F.when(found == 0, NO_SHARE).otherwise(found)

    a, b = share(F.col("positives"), "_p"), share(F.col("rows") - F.col("positives"), "_n")
    weighed = stored(found.join(totals, "column").withColumn("weight", F.ln(a / b))
                     .withColumn("_value", (a - b) * F.col("weight")), "predictive-power")
    values_of = weighed.groupBy("column").agg(F.sum("_value").alias("information_value"))
    return weighed.join(values_of, "column").select(
        "column", "bin", "low", "high", "rows", "positives", "weight", "information_value")
