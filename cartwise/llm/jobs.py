"""The text operators as jobs over a folder of tables: each takes (spark, data_dir) and returns its result.

``documents`` has ``doc_id`` and ``text``, ``labels`` judges some of them,
``benchmark`` holds evaluation items and ``pages`` raw HTML. The environment
variable ``TOKENIZER_DIR`` names the folder of tokenizer files on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm import compression_quality, decontamination, html_text, packing, piece_sampling, private_data, quality_rules, repeated_passages, simhash, token_counts, token_files, whitening
from cartwise.session import stage_folder, stage_table

END_ID = 2


def _table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").select(*columns)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "documents", "doc_id", "text")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A third of all document ids, kept from training so that scores can be judged on them."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, exactly or edited, with the item and its place."""
    return decontamination.find_contaminated(_documents(spark, data_dir), _table(spark, data_dir, "benchmark", "item_id", "text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, data_dir, "pages", "page_id", "url", "html")
    found = html_text.extract_text(pages, html_text.fit_labeller(pages)).drop("html")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids in order, and list each document's place, length and checksum from the files."""
    path = f"{stage_folder(spark)}/tokens"
    token_files.write_token_files(_documents(spark, data_dir), path, tokenizer_file("word_bpe_49k.json"), END_ID)
    return token_files.read_token_digests(spark, path)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document. The cache starts empty here; give the operator a lasting folder to reuse counts."""
    cache = f"{stage_folder(spark)}/counts"
    return token_counts.count_tokens(_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), cache)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words or more that occur elsewhere."""
    kept = repeated_passages.remove_repeated(_documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a classifier that learns from the labels that are not held out."""
    docs, labels = _documents(spark, data_dir), _table(spark, data_dir, "labels", "doc_id", "quality")
    scored = compression_quality.fit_classifier(docs, labels.filter(~held_out())).score(docs)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(_documents(spark, data_dir), shingle=4, most=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled segmentation of every document, and whether decoding gives back its text."""
    coded = piece_sampling.sample_pieces(_documents(spark, data_dir), tokenizer_file("piece_bpe_32k.model"), verify=True)
    return coded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "lossless")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.apply_rules(_documents(spark, data_dir))


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document has personal data, or terms that give some away."""
    found = private_data.find_private_data(_documents(spark, data_dir))
    base = private_data.list_spans(*private_data.PATTERNS)
    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in private_data.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), private_data.list_spans(*private_data.PATTERNS, "term").alias("spans"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces of at most 1,024 tokens, with their checksums and places in packed sequences."""
    pieces = stage_table(packing.cut_documents(_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), END_ID))
    return packing.place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).withColumn("length", F.col("length").cast("long"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the first eight principal components. ``deviation`` is null where it needs over 64 bits."""
    found = whitening.whitened_components(_table(spark, data_dir, "embeddings", "vec_id", "embedding"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS long)"))
