"""Feature encoding fitted on train rows only and applied unchanged to every split.

* continuous columns: ``(x - mean) / scale`` with the population standard
  deviation as scale (1 when it is 0 or undefined); NULL and NaN stay NULL;
* categorical columns: one 0/1 indicator per value seen in train, numbers in
  ascending order, then texts, plus a last ``<col>_nan`` indicator if train had
  missing values; unseen values give all zeros;
* ordinal columns: the index of the value in the declared levels, -1 for any
  other value, NULL or NaN; nothing is fitted.

The categories are a table, the dictionary, which Spark builds, sorts and joins to
the rows; the driver knows only how many each column has. So a column may have any
number of them. Encoded rows stay as narrow as the source: one code per column, for a
category its place in the dictionary. Indicators exist only where they are asked for,
as entries of a sparse vector or as rows of the long form.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from scorewright import layout
from scorewright.functions.expressions import python_float_text
from scorewright.operators.contracts import FeatureContract
from scorewright.operators.ordering import with_positions
from scorewright.workspace import new_run_dir

CATALOG = "feature_index int, feature string, kind string"
DICTIONARY = "column string, rank int, value double, name string, text string"
#: Feature names are sent to every task up to this number; Spark chooses the join beyond it.
BROADCAST_NAMES = 1_000_000


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _d(value: float) -> str:
    return f"({float(value)!r}D)"


def _clean(name: str) -> str:
    return f"nanvl(CAST({_q(name)} AS DOUBLE), CAST(NULL AS DOUBLE))"


@dataclass(frozen=True)
class CodedColumn:
    """A source column, the code that stands for it, and its features: ``size`` from ``first``."""

    source: str
    kind: str
    code: str
    first: int
    size: int


@dataclass
class FeatureEncoder:
    """Fitted encoding state: statistics, ordinal levels, and where the categories are.

    ``sizes`` holds the number of categories of each column, ``dictionary`` the folder of the
    table with one row for each of them.
    """

    contract_name: str
    version: str
    continuous: list[str]
    categorical: list[str]
    ordinal: list[str]
    means: dict[str, float | None] = field(default_factory=dict)
    scales: dict[str, float] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)
    sds: dict[str, float | None] = field(default_factory=dict)
    sizes: dict[str, int] = field(default_factory=dict)
    levels: list[float] = field(default_factory=lambda: list(layout.ORDINAL_LEVELS))
    dictionary: str = field(default="", compare=False)

    @property
    def columns(self) -> list[CodedColumn]:
        """The source columns in the order of their features."""
        out, first = [], 0
        for kind, names in (("continuous", self.continuous), ("categorical", self.categorical),
                            ("ordinal", self.ordinal)):
            for name in names:
                size = self.sizes[name] if kind == "categorical" else 1
                out.append(CodedColumn(name, kind, f"c{len(out):03d}", first, size))
                first += size
        return out

    @property
    def n_features(self) -> int:
        return sum(c.size for c in self.columns)

    def categories(self, spark: SparkSession) -> DataFrame:
        """The dictionary: (column, rank, value, name, text)."""
        return spark.read.schema(DICTIONARY).parquet(self.dictionary)

    def value(self, column: CodedColumn) -> Column:
        """A continuous or ordinal column encoded as one feature."""
        name = column.source
        if column.kind == "continuous":
            m = self.means.get(name)
            return F.expr("CAST(NULL AS DOUBLE)" if m is None
                          else f"(({_clean(name)} - {_d(m)}) / {_d(self.scales[name])})")
        levels = ", ".join(_d(v) for v in self.levels)
        return F.expr(f"CAST(coalesce(array_position(array({levels}), {_clean(name)}), 0) - 1 "
                      f"AS DOUBLE)")

    def encode(self, df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """Add a code for each source column, keeping ``keep`` or all columns.

        A category's code counts from 0 within its column; a value not seen in train has the
        column's number of categories. Spark broadcasts the categories if they are few.
        """
        kept = [F.col(_q(c)) for c in (keep if keep is not None else df.columns)]
        codes = []
        for column in self.columns:
            if column.kind != "categorical":
                codes.append(self.value(column).alias(column.code))
                continue
            own = self.categories(df.sparkSession).where(F.col("column") == column.source)
            number, text, found = (f"{column.code}_{part}" for part in ("value", "text", "found"))
            key = number if _is_number(df, column.source) else text
            own = own.select(F.col("value" if key == number else "text").alias(key),
                             F.col("rank").alias(found))
            df = df.join(own, _category(df, column.source)[key == text].eqNullSafe(F.col(key)), "left")
            codes.append(F.coalesce(found, F.lit(column.size)).cast("double").alias(column.code))
        return df.select(*kept, *codes)

    def vectors(self, df: DataFrame, out: str = "features") -> DataFrame:
        """Add all features as one vector, sparse where that is smaller; missing values count as 0."""
        coded = self.encode(df).fillna(0.0, [c.code for c in self.columns])
        hot = [c for c in self.columns if c.kind == "categorical" and c.size]
        if hot:
            sized = coded.select("*", *[F.col(c.code).alias(f"{c.code}_in", metadata={
                "ml_attr": {"type": "nominal", "num_vals": c.size}}) for c in hot])
            coded = OneHotEncoder(inputCols=[f"{c.code}_in" for c in hot], handleInvalid="keep",
                                  outputCols=[f"{c.code}_out" for c in hot]).fit(sized).transform(sized)
        parts = [f"{c.code}_out" if c in hot else c.code for c in self.columns
                 if c in hot or c.kind != "categorical"]
        return VectorAssembler(inputCols=parts, outputCol=out).transform(coded).select(*df.columns, out)

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str, dictionary: str) -> FeatureEncoder:
        return cls(**{**json.loads(text), "dictionary": dictionary})


def _is_number(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, NumericType)


def _category(df: DataFrame, name: str) -> tuple[Column, Column]:
    """A category as (number, text); a missing one is null in both."""
    if _is_number(df, name):
        return F.expr(_clean(name)), F.lit(None).cast("string")
    return F.lit(None).cast("double"), F.col(_q(name)).cast("string")


def fit_encoder(train: DataFrame, contract: FeatureContract,
                levels: Sequence[float] = layout.ORDINAL_LEVELS) -> FeatureEncoder:
    """Fit scaling statistics and the dictionary of categories on ``train`` rows only."""
    contract.validate()
    aggs = []
    for i, c in enumerate(contract.continuous):
        v = F.expr(_clean(c))
        aggs += [F.avg(v).alias(f"m{i}"), F.stddev_pop(v).alias(f"s{i}"),
                 F.count(v).alias(f"n{i}")]
    stats = train.agg(*aggs).first() if aggs else None
    enc = FeatureEncoder(contract.name, contract.version, list(contract.continuous),
                         list(contract.categorical), list(contract.ordinal),
                         levels=[float(v) for v in levels])
    for i, c in enumerate(contract.continuous):
        m, s, n = stats[f"m{i}"], stats[f"s{i}"], stats[f"n{i}"]
        enc.means[c] = m
        enc.sds[c] = s
        enc.counts[c] = int(n)
        enc.scales[c] = 1.0 if s is None or s == 0.0 else float(s)
    if contract.categorical:
        spark = train.sparkSession
        enc.dictionary = new_run_dir(spark, "dictionary")
        train_categories(train, contract.categorical).write.parquet(enc.dictionary)
        sizes = {r["column"]: r["count"] for r in enc.categories(spark).groupBy("column").count().collect()}
        enc.sizes = {c: sizes.get(c, 0) for c in contract.categorical}
    return enc


def save_encoder(enc: FeatureEncoder, spark: SparkSession, folder: str) -> None:
    """Save a fitted encoding: its state, and the dictionary of categories beside it."""
    if enc.dictionary:
        enc.categories(spark).write.mode("errorifexists").parquet(f"{folder}/dictionary")
    spark.createDataFrame([(enc.to_json(),)], "state string").write.mode(
        "errorifexists").json(f"{folder}/encoder_state")


def load_encoder(spark: SparkSession, folder: str) -> FeatureEncoder:
    """The encoding that ``save_encoder`` saved in ``folder``."""
    state = spark.read.schema("state string").json(f"{folder}/encoder_state").first().state
    return FeatureEncoder.from_json(state, f"{folder}/dictionary")


def train_categories(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The values of each categorical column in encoding order: (column, rank, value, name, text).

    Numbers ascend, then texts; a missing value, if train has one, comes last as
    ``<column>_nan``. The distinct values of all columns are sorted together over many tasks.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column"), number.alias("value"), text.alias("text"))
                      for c in columns for number, text in [_category(train, c)]])
    distinct, _ = with_positions(train.select(F.inline(cells)).distinct(), ["column", "value", "text"])
    first = {r["column"]: r["first"] for r in
             distinct.groupBy("column").agg(F.min("position").alias("first")).collect()}
    starts = F.create_map(*[F.lit(x) for c in columns for x in (c, first.get(c, 0))])
    text = F.coalesce(python_float_text(F.col("value")), "text", F.lit("nan"))
    return distinct.select("column", (F.col("position") - starts[F.col("column")]).cast("int").alias("rank"),
                           "value", F.concat("column", F.lit("_"), text).alias("name"), "text")


def scaler_stats(enc: FeatureEncoder, spark) -> DataFrame:
    """Fitted statistics as a table: (column, mean, sd, scale, n)."""
    rows = [(c, enc.means[c], enc.sds[c], enc.scales[c], enc.counts[c]) for c in enc.continuous]
    return spark.createDataFrame(rows, "column string, mean double, sd double, scale double, "
                                       "n bigint")


def feature_names(enc: FeatureEncoder, spark: SparkSession) -> DataFrame:
    """One row per encoded feature: (feature_index, feature, kind)."""
    single = spark.createDataFrame([(c.first, c.source, c.kind) for c in enc.columns
                                    if c.kind != "categorical"], CATALOG)
    if not enc.dictionary:
        return single
    first = F.create_map(*[F.lit(x) for c in enc.columns if c.kind == "categorical"
                           for x in (c.source, c.first)])
    return single.union(enc.categories(spark).select(
        (first[F.col("column")] + F.col("rank")).cast("int"), "name", F.lit("categorical")))


def catalog(enc: FeatureEncoder, spark: SparkSession) -> DataFrame:
    """One row per encoded feature: (position, name, kind, n_features, version)."""
    return feature_names(enc, spark).select(
        F.col("feature_index").alias("position"), F.col("feature").alias("name"), "kind",
        F.lit(enc.n_features).cast("int").alias("n_features"), F.lit(enc.version).alias("version"))


def to_long(encoded: DataFrame, enc: FeatureEncoder, keys: Sequence[str],
            kinds: Sequence[str] | None = None) -> DataFrame:
    """One row per row and feature: keys, feature_index, feature, value."""
    def cell(index: Column, value: Column) -> Column:
        return F.struct(index.cast("int").alias("feature_index"), value.cast("double").alias("value"))

    def features_of(c: CodedColumn) -> Column:
        if c.kind != "categorical":
            return F.array(cell(F.lit(c.first), F.col(c.code)))
        return F.transform(F.sequence(F.lit(0), F.lit(c.size - 1)),
                           lambda i: cell(i + c.first, (i == F.col(c.code)).cast("int")))

    cells = [features_of(c) for c in enc.columns if c.size and (kinds is None or c.kind in kinds)]
    rows = encoded.select(*keys, F.inline(F.concat(*cells)))
    names = feature_names(enc, encoded.sparkSession).drop("kind")
    if enc.n_features <= BROADCAST_NAMES:  # else all rows of a feature may meet in one task
        names = F.broadcast(names)
    return rows.join(names, "feature_index").select(*keys, "feature_index", "feature", "value")


def bin_edges(train: DataFrame, columns: Sequence[str], bins: int = 255,
              accuracy: int = 10000) -> DataFrame:
    """Approximate i/bins quantiles (i = 1..bins-1) of each column: (column, i, edge).

    ``percentile_approx`` keeps a bounded sketch per column on every executor
    and merges them, so one pass serves all columns; NULL and NaN are ignored.
    Rank error is at most n/accuracy.
    """
    probs = F.array(*[F.lit(i / bins) for i in range(1, bins)])
    aggs = [F.percentile_approx(F.expr(_clean(c)), probs, accuracy).alias(f"q{k}")
            for k, c in enumerate(columns)]
    sketches = train.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"q{k}").alias("edges"))
                     for k, c in enumerate(columns)])
    return (sketches.select(F.inline(rows))
            .select("column", F.posexplode("edges").alias("pos", "edge"))
            .select("column", (F.col("pos") + 1).cast("int").alias("i"), "edge"))
