"""From raw documents to training tokens: filter, de-duplicate, decontaminate, sanitise, encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm import compression_quality, decontamination, piece_sampling, private_data, simhash
from cartwise.llm.jobs import held_out, tokenizer_file
from cartwise.session import stage_table


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out())
    return compression_quality.fit_classifier(docs, labels).score(docs).filter("score >= 0.5").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with close fingerprints."""
    return simhash.drop_near_duplicates(docs, shingle=4, most=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    row = F.xxhash64("doc_id", "text")
    found = decontamination.find_contaminated(docs.select(row.alias("doc_id"), "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    leaks = found.select(F.col("doc_id").alias("leaking row"))
    return docs.join(leaks, row == F.col("leaking row"), "left_anti")


def hide_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data, and terms that give it away, replaced by their kind."""
    return private_data.sanitise(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sampled SentencePiece ids of each document."""
    return piece_sampling.sample_pieces(docs, tokenizer_file("piece_bpe_32k.model")).select("doc_id", "lang", "source", "pieces")


STAGES = [
    ("quality classifier", keep_good_text),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("PII", hide_private_data),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored before the next reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stage_table(stage(spark, docs, data_dir))
    return docs
