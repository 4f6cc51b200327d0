"""Token ids as Parquet lists, written in document order for selective reads."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.llm.tokenizers import tokens_of
from cartwise.llm.words import slices

SCHEMA = "part int, place long, doc_id long, n_tokens long, tokens array<int>"

#: Parquet layout: token ids by dictionary, the ascending columns by deltas; small row
#: groups and pages, whose indexes let a reader of a few documents skip the others.
LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#place": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text of ``docs`` (``doc_id``, ``text``), append ``end_id`` and write the ids to ``path``.

    Documents lie in ascending ``doc_id`` order within and across the files;
    null ids come first, rows of equal id are ordered by their text's hash. A
    null text counts as empty and has only the end id. ``part`` numbers the
    files in order and ``place`` counts the tokens before a document in its
    file. A range shuffle on (id, hash) spreads any number of equal ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tokens_of(tokenizer)
        place, part_number = 0, TaskContext.get().partitionId()
        for batch in batches:
            for part in slices(batch, "text"):
                ids, offsets = tokens.ids(part.column("text"), end_id)
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
                columns = [np.full(part.num_rows, part_number, np.int32), place + offsets[:-1], part.column("doc_id"), np.diff(offsets), lists]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["part", "place", "doc_id", "n_tokens", "tokens"])
                place += int(offsets[-1])

    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(encode, SCHEMA).write.options(**LAYOUT).parquet(path)


def _with_starts(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Replace ``part`` and ``place`` by ``start``, the tokens of all documents before.

    The running sum has one row per file; within a file ``place`` has it already.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    bases = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    others = [c for c in rows.columns if c not in ("part", "place", "doc_id")]
    return rows.join(bases, "part").select("doc_id", (F.col("base") + F.col("place")).alias("start"), *others)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` and ``n_tokens`` of each document, without reading any token."""
    files = spark.read.schema(SCHEMA).parquet(path)
    return _with_starts(files.drop("tokens"), files)


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """:func:`read_token_index` with ``ids_crc32``, the CRC-32 of each document's ids as little-endian 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ids = np.ascontiguousarray(lists.values.to_numpy(), "<u4").view(np.uint8)
            cuts = lists.offsets.to_numpy().astype(np.int64) * 4
            crcs = [zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
            columns = [batch.column(c) for c in ("part", "place", "doc_id", "n_tokens")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(crcs, pa.int64())], ["part", "place", "doc_id", "n_tokens", "ids_crc32"])

    files = spark.read.schema(SCHEMA).parquet(path)
    return _with_starts(files.mapInArrow(digest, "part int, place long, doc_id long, n_tokens long, ids_crc32 long"), files)
