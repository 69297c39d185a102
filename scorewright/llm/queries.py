"""Named corpus jobs over a folder of tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.compression import CompressionModel, fit, quality_score
from scorewright.llm.decontamination import find_leaks
from scorewright.llm.html_text import extract_text
from scorewright.llm.mixing import mix_sources
from scorewright.llm.quality_rules import judge_documents
from scorewright.llm.repeats import remove_repeats
from scorewright.llm.secrets import PATTERNS, find_secrets
from scorewright.llm.shingle_join import similar_groups
from scorewright.llm.simhash import near_duplicates
from scorewright.llm.token_counts import count_tokens
from scorewright.llm.url_filters import judge_urls, page_links
from scorewright.tables import read_table
from scorewright.workspace import new_run_dir

#: Documents with more tokens than this don't fit a training sequence.
TOKEN_LIMIT = 4096
#: A document is good enough if its quality score is at least this.
GOOD_ENOUGH = 0.3
#: host, path, verdict
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"),
             ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials, and how many of each named kind.

    base_sha256 is the digest of the spans of the named patterns, so that two scans can be
    compared without their lists; ``spans`` also has the strings that only look random.
    """
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    found = find_secrets(read_table(spark, folder, "documents"))
    named = F.filter("spans", lambda s: s["rank"] < len(PATTERNS))
    counts = [_count(p.kind) for p in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed(named), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-copies it is in."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
                        .alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    return mix_sources(read_table(spark, folder, "documents"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, and whether the fixed rules and the trees keep it."""
    judged = judge_documents(read_table(spark, folder, "documents"),
                             read_table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "score")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens every document has, and whether that is more than a sequence holds.

    Starts from an empty cache, so it encodes every distinct text.
    """
    counted = count_tokens(read_table(spark, folder, "documents"),
                           os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"),
                           new_run_dir(spark, "token-cache"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url",
                                                      extract_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a benchmark item, and where: one row for each such pair."""
    return find_leaks(read_table(spark, folder, "documents"),
                      read_table(spark, folder, "benchmark"))


def held_out() -> Column:
    """A fifth of the documents, whose labels no model sees."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_model(spark: SparkSession, folder: str) -> CompressionModel:
    """The compression classifier, fitted to the labels that aren't held out."""
    labels = read_table(spark, folder, "labels").where(~held_out())
    return fit(read_table(spark, folder, "documents"),
               labels.select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality, judged by compression."""
    scored = read_table(spark, folder, "documents").select(
        "doc_id", held_out().alias("held_out"),
        quality_score("text", quality_model(spark, folder)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_ENOUGH).cast("int"))


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words every document loses with passages that occur more than once."""
    cut = remove_repeats(read_table(spark, folder, "documents"), length=35)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"),
                      F.sha2("text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the address of every web page is allowed, by its own rule or its aliases'."""
    pages = read_table(spark, folder, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules, page_links(pages))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of documents that share at least four fifths of their word shingles."""
    return similar_groups(read_table(spark, folder, "documents"), size=5, percent=80)
