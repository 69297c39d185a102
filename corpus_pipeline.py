"""From raw documents to a training mix: filter, deduplicate, decontaminate, mask, mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright.llm.compression import quality_score
from scorewright.llm.decontamination import without_leaks
from scorewright.llm.mixing import mix_sources
from scorewright.llm.queries import GOOD_ENOUGH, quality_model
from scorewright.llm.secrets import mask_secrets
from scorewright.llm.simhash import one_of_each
from scorewright.tables import read_table
from scorewright.workspace import stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the compression classifier finds bad."""
    return docs.where(quality_score("text", quality_model(spark, sf_dir)) >= GOOD_ENOUGH)


def deduplicated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each(docs, shingle=3, max_bits=3)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials; the documents stay."""
    return mask_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How many words of each document the final mix takes."""
    return mix_sources(docs)


STAGES = [("quality classifier", good_quality), ("near duplicates", deduplicated),
          ("benchmark decontamination", decontaminated), ("secrets", masked),
          ("source mix", mixed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents, each to what the one before has kept."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-pipeline")
    return docs
