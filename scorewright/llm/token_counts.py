"""Count the tokens of every text, encoding each distinct text once and ever.

Counts are kept in a cache table under the digests of the text and of the tokenizer's file.
A run looks its texts up there, encodes only the distinct ones that are missing, and adds
them, so a corpus that grows costs only its new texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.workspace import path_exists, stored

CACHE = "tokenizer string, digest binary, n_tokens long"
#: A text is common if more than one row in this many has it, so there are fewer common texts.
COMMON = 1000


@lru_cache(maxsize=2)
def load_counter(path: str) -> Callable[[list[str]], list[int]]:
    """A function that counts tokens as the file's library does: sentencepiece for .model,
    tokenizers for .json. No begin, end or other special tokens are added, nothing is cut."""
    if path.endswith(".model"):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    import tokenizers
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row, repeated rows included.

    tokenizer: path of a tokenizer file, the same on every machine. cache: folder of the cache
    table, made if it is missing; runs append to it. A null text counts as an empty one, which
    is all the normalisation there is: any other could change a count.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(Path(tokenizer).read_bytes()).hexdigest()
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.unhex(F.md5(text)).alias("digest"))

    def known() -> DataFrame:
        table = spark.read.schema(CACHE).parquet(cache) if path_exists(spark, cache) \
            else spark.createDataFrame([], CACHE)
        # Two runs at the same time may both have added a text.
        return (table.where(F.col("tokenizer") == version).groupBy("digest")
                .agg(F.first("n_tokens").alias("n_tokens")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = load_counter(tokenizer)
        for batch in batches:
            texts = batch.column("text")
            counts = [n for i in range(0, len(texts), 64) for n in count(texts[i:i + 64].to_pylist())]
            yield pa.record_batch({"tokenizer": pa.array([version] * len(texts), pa.string()),
                                   "digest": batch.column("digest"),
                                   "n_tokens": pa.array(counts, pa.int64())})

    # One copy of a text from each task goes on, before the lookup moves any.
    distinct = keyed.select("digest", "text").dropDuplicates(["digest"])
    distinct.join(known(), "digest", "left_anti").mapInArrow(encode, CACHE).write.mode(
        "append").parquet(cache)

    rows = stored(keyed.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                               "digest"), "token-counts")
    # A lookup by digest takes all rows of a text to one task, so common texts are broadcast.
    common = rows.groupBy("digest").count().where(F.col("count") > rows.count() / COMMON)
    common = F.broadcast(stored(common.join(known(), "digest").select("digest", "n_tokens"),
                                "token-counts"))
    rare = rows.join(common, "digest", "left_anti").join(known(), "digest")
    return rows.join(common, "digest").unionByName(rare).select("doc_id", "n_bytes", "n_tokens")
