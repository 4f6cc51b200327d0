"""Token counts behind a cache keyed by the digests of content and tokenizer."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.tokenizers import tokens_of
from cartwise.llm.words import slices

CACHE = "content binary, tokenizer string, n_tokens long"


def tokenizer_version(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, limit: int = 1024) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): UTF-8 size, token count, whether it exceeds ``limit``.

    ``cache`` is a Parquet folder that grows by every distinct text not seen
    before with this version of the tokenizer file; it may start out missing.
    The content digest is taken after mapping null to the empty text, the only
    normalisation that keeps every count. Each distinct text is sent and
    encoded once: a partial aggregation drops copies before the shuffle. The
    join that hands the counts back carries no texts, and Spark splits it
    where one text has very many copies. Other columns are not read.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer)
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("content"))
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache)

    def known() -> DataFrame:
        stored = spark.read.schema(CACHE).parquet(cache)
        return stored.filter(F.col("tokenizer") == version).groupBy("content").agg(F.min("n_tokens").alias("n_tokens"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tokens_of(tokenizer)
        for batch in batches:
            for part in slices(batch, "text"):
                counts = pa.array(tokens.counts(part.column("text")), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("content"), counts], ["content", "n_tokens"])

    missing = keyed.groupBy("content").agg(F.first("text").alias("text")).join(known(), "content", "left_anti")
    counted = missing.mapInArrow(encode, "content binary, n_tokens long")
    counted.select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)
    return (
        keyed.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content")
        .join(known(), "content")
        .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )
