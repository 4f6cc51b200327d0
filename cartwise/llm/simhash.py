"""Near-duplicate groups by 64-bit SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.components import components
from cartwise.llm.words import SPACED, find_words, slices, text_bytes
from cartwise.session import stage_table

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Index rows handled in one task.
ROWS_PER_TASK = 1 << 20
#: A longer posting list is indexed again by finer cells instead of comparing all its pairs.
LONG_LIST = 4096


def fingerprints_of(texts: pa.Array, shingle: int) -> np.ndarray:
    """The SimHash of each text over its shingles of lower-cased words; zero without words."""
    data, offsets = text_bytes(texts)
    words = find_words(_LOWER[data], offsets, SPACED)
    n_words = np.diff(words.first)
    # Copy the words behind each other with one space after each, so that a shingle is one byte range.
    sizes = words.ends - words.starts + 1
    to = np.cumsum(sizes) - sizes
    spaced = SPACED[data]
    kept = np.full(int(sizes.sum()), 32, np.uint8)
    kept[np.arange(int(spaced.sum())) + np.repeat(np.arange(len(sizes)), sizes - 1)] = words.data[spaced]
    counts = np.where(n_words > 0, np.maximum(n_words - shingle + 1, 1), 0)
    row = np.repeat(np.arange(len(counts)), counts)
    begin = words.first[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    last = np.minimum(begin + shingle, words.first[row + 1]) - 1
    raw, digest = kept.tobytes(), xxhash.xxh64_intdigest
    starts, ends = to[begin].tolist(), (to[last] + sizes[last] - 1).tolist()
    hashes = np.fromiter((digest(raw[a:b], 42) for a, b in zip(starts, ends, strict=True)), np.uint64, len(row))
    result = np.zeros(len(counts), np.uint64)
    filled = np.flatnonzero(counts)
    if len(filled):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, (np.cumsum(counts) - counts)[filled], axis=0, dtype=np.int32)
        result[filled] = np.packbits(2 * ones > counts[filled, None], axis=1, bitorder="little").reshape(-1).view(np.uint64)
    return result


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id``, ``content`` (hash of the text) and ``fingerprint`` (long) of every row; a null text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values = fingerprints_of(part.column("text"), shingle).view(np.int64)
                columns = [part.column("doc_id"), part.column("content"), pa.array(values)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "content", "fingerprint"])

    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("content"))
    return keyed.mapInArrow(compute, "doc_id long, content long, fingerprint long")


class _Forest:
    """Components of numbered items, each known by its least item."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.root[a], self.root[b]
            open_ = a != b
            if not open_.any():
                return
            a, b = a[open_], b[open_]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (self.root != self.root[self.root]).any():
                self.root = self.root[self.root]


def _halves(cells: list[int]) -> list[int]:
    """Split each cell, a mask of neighbouring bits, into its lower and upper half."""
    out = []
    for cell in cells:
        bits = [1 << i for i in range(64) if cell >> i & 1]
        out += [sum(bits[: len(bits) // 2]), sum(bits[len(bits) // 2 :])]
    return out


def _link(values: np.ndarray, items: np.ndarray, keys: np.ndarray, free: list[list[int]], which: np.ndarray, most: int, forest: _Forest) -> None:
    """Join all pairs within ``most`` bits inside each posting list (rows of equal ``which`` and ``keys``).

    ``free[which]`` are the cells in which the list's values may differ.
    """
    order = np.lexsort((keys, which))
    values, items, keys, which = values[order], items[order], keys[order], which[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (which[1:] != which[:-1])
    begin = np.flatnonzero(new)
    size = np.diff(np.append(begin, len(keys)))
    ends = np.repeat(begin + size, size)
    long_ = (size > LONG_LIST) & np.array([free[w][0].bit_count() > 1 for w in which[begin]], bool)
    at = np.flatnonzero(np.repeat(~long_ & (size > 1), size))
    gap = 1
    while len(at := at[at + gap < ends[at]]):
        near = at[np.bitwise_count(values[at] ^ values[at + gap]) <= most]
        forest.join(items[near], items[near + gap])
        gap += 1
    for b, n in zip(begin[long_], size[long_], strict=True):
        cells = _halves(free[which[b]])
        index_and_link(values[b : b + n], items[b : b + n], cells, most, forest)


def position_sets(cells: list[int], most: int) -> list[tuple[int, list[int]]]:
    """Each way to choose the cells that must agree, as (mask of these, the other cells)."""
    chosen = [set(c) for c in combinations(range(len(cells)), len(cells) - most)]
    return [(sum(cells[i] for i in c), [cells[i] for i in range(len(cells)) if i not in c]) for c in chosen]


def index_and_link(values: np.ndarray, items: np.ndarray, cells: list[int], most: int, forest: _Forest) -> None:
    """Index values by every set of cells that must agree, and join the close pairs of each list."""
    for mask, others in position_sets(cells, most):
        _link(values, items, values & np.uint64(mask), [others], np.zeros(len(values), np.int8), most, forest)


def near_duplicates(docs: DataFrame, shingle: int = 4, most: int = 4) -> DataFrame:
    """``doc_id``, ``content``, ``fingerprint`` (long) and the group of each row of ``docs``.

    ``root`` names the group; ``component_id`` is its least ``doc_id``. A group
    is all that is linked through close fingerprints.

    Two fingerprints link when at most ``most`` (1 to 4) bits differ. Then at
    least 8 - ``most`` of their 8 bytes agree, position by position. The
    inverted index lists each distinct fingerprint under every set of that
    many (position, byte) entries, so a pair meets in a list exactly if its
    tally of shared entries reaches the guaranteed minimum; the bit distance is
    then verified. Copies of a fingerprint are folded first. A list that near
    copies make long is indexed again by half-byte, then quarter-byte cells, so no
    list needs all its pairs, and tasks only return a spanning forest of the
    links. Texts without words have fingerprint zero and link like any other.
    Rows with a null ``doc_id`` keep it and get the least id of their group, if any.
    """
    spark = docs.sparkSession
    prints = stage_table(fingerprints(docs, shingle))
    distinct = stage_table(prints.select("fingerprint").distinct())
    sets = position_sets([255 << 8 * i for i in range(8)], most)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for which, (mask, _) in enumerate(sets):
                columns = [np.full(len(values), which, np.int8), (values & np.uint64(mask)).view(np.int64), values.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["which", "key", "fingerprint"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("which", pa.int8()), ("key", pa.int64()), ("fingerprint", pa.int64())]))
        values = rows.column("fingerprint").to_numpy().view(np.uint64)
        known, items = np.unique(values, return_inverse=True)
        forest = _Forest(len(known))
        _link(values, items, rows.column("key").to_numpy(), [others for _, others in sets], rows.column("which").to_numpy(), most, forest)
        known, root = known.view(np.int64), forest.root
        child = np.flatnonzero(root != np.arange(len(root)))
        yield pa.RecordBatch.from_arrays([pa.array(known[child]), pa.array(known[root[child]])], ["a", "b"])

    tasks = max(spark.sparkContext.defaultParallelism, distinct.count() * len(sets) // ROWS_PER_TASK + 1)
    listed = distinct.mapInArrow(index, "which byte, key long, fingerprint long").repartition(tasks, "which", "key")
    groups = components(listed.mapInArrow(link, "a long, b long"))
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    rooted = least.join(groups, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "doc_id", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.drop("doc_id").join(rooted.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root")
    return prints.join(named, "fingerprint").select("doc_id", "content", "fingerprint", "root", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, most: int = 4) -> DataFrame:
    """One row of each group of :func:`near_duplicates`, the one with the least ``doc_id`` (null last), with all columns."""
    groups = near_duplicates(docs, shingle, most)
    first = groups.groupBy("root").agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "content")).alias("kept"))
    kept = first.select(F.xxhash64("kept.doc_id", "kept.content").alias("kept row"))
    keyed = docs.withColumn("row key", F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64("text")))
    return keyed.join(kept, F.col("row key") == F.col("kept row"), "left_semi").dropDuplicates(["row key"]).drop("row key")
