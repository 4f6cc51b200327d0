"""Removal of passages that occur more than once in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.words import find_words, mix, range_hashes, slices, text_bytes

#: Windows whose hashes meet in one task.
WINDOWS_PER_BUCKET = 1 << 20
_PACKED = "bucket int, chunk long, docs binary, hashes binary, places binary"


def _positions(packed: bytes, n: int) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed, f"<u{len(packed) // n}"), dtype=np.int64)


def _pack_positions(places: np.ndarray) -> bytes:
    """Ascending positions as differences of two bytes each if they fit, else of four."""
    steps = np.diff(places, prepend=0)
    return steps.astype("<u2" if steps.max() < 1 << 16 else "<u4").tobytes()


def repeated_spans(docs: DataFrame, window: int = 35) -> DataFrame:
    """``doc_id``, ``content`` (hash of the text) and ``spans``: the word ranges covered by repeated windows.

    A window is ``window`` consecutive words of one text; it is repeated if the
    same words start anywhere else too, in the same text or another. ``spans``
    holds start and end (exclusive) of each maximal range as 32-bit integers in
    a row. Texts without a repeated window have no row, equal rows have one.

    Tasks hash the windows of a few megabytes of text (a chunk) with a rolling
    hash and send each distinct hash once per chunk, packed into one row for
    each bucket of hashes. Bucket tasks find hashes that several chunks sent, and
    return their positions to the chunk. So a window shared by very many texts
    costs one entry per chunk, and no task sees more than its share. Within a
    bucket 48 hash bits tell windows apart; the chance that a unique window
    looks repeated is about 4e-9, or the number of windows over 2**64 if that is more.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // 6 // WINDOWS_PER_BUCKET + 16

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text"):
                chunk += 1
                words = find_words(*text_bytes(part.column("text")))
                starts = np.arange(len(words.starts))
                room = np.repeat(words.first[1:], np.diff(words.first)) - starts
                starts = starts[room >= window]
                if not len(starts):
                    continue
                codes = range_hashes(words.data + np.uint64(1), words.starts, words.ends)
                hashes = range_hashes(codes, starts, starts + window)
                order = np.argsort(hashes)
                new = np.ones(len(order), bool)
                new[1:] = hashes[order[1:]] != hashes[order[:-1]]
                again = ~new
                again[:-1] |= ~new[1:]
                here = np.sort(starts[order[again]])
                sent = np.sort(order[new])
                bucket = (mix(hashes[sent]) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
                order = np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")
                sent, bucket = sent[order], bucket[order].astype(np.int64)
                cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
                low = np.ascontiguousarray(hashes[sent].view(np.uint8).reshape(-1, 8)[:, :6])
                ids, content = (part.column(c).to_numpy() for c in ("doc_id", "content"))
                about = np.stack([ids, content, words.first[:-1]]).astype(np.int64)
                rows = [(chunk % buckets, chunk, about.tobytes(), None, here.astype("<i4").tobytes())]
                for a, b in zip(cuts, cuts[1:], strict=False):
                    rows.append((int(bucket[a]), chunk, None, low[a:b].tobytes(), _pack_positions(starts[sent[a:b]])))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.int64(), *[pa.binary()] * 3), strict=True)], ["bucket", "chunk", "docs", "hashes", "places"])

    def match(rows: pa.Table) -> pa.Table:
        """Positions whose hash another chunk sent too. Rows about a chunk's documents pass through."""
        about = rows.column("docs").is_valid()
        passed = rows.filter(about).select(["chunk", "docs", "places"])
        sent = rows.filter(pc.invert(about)).select(["chunk", "hashes", "places"]).to_pylist()
        if not sent:
            return passed
        counts = [len(r["hashes"]) // 6 for r in sent]
        hashes = np.zeros((sum(counts), 8), np.uint8)
        hashes[:, :6] = np.frombuffer(b"".join(r["hashes"] for r in sent), np.uint8).reshape(-1, 6)
        hashes = hashes.view(np.uint64).reshape(-1)
        order = np.argsort(hashes)
        same = hashes[order[1:]] == hashes[order[:-1]]
        found = np.zeros(len(hashes), bool)
        found[order[1:][same]] = found[order[:-1][same]] = True
        hits = zip(sent, counts, np.split(found, np.cumsum(counts)[:-1]), strict=True)
        out = [(r["chunk"], None, _positions(r["places"], n)[hit].astype("<i4").tobytes()) for r, n, hit in hits if hit.any()]
        columns = list(zip(*out, strict=True)) or [[], [], []]
        return pa.concat_tables([passed, pa.table([pa.array(c, f.type) for c, f in zip(columns, passed.schema, strict=True)], passed.schema)])

    def merge(rows: pa.Table) -> pa.Table:
        """Word ranges of a chunk's texts from all repeated positions in it."""
        places = np.unique(np.frombuffer(b"".join(rows.column("places").to_pylist()), "<i4"))
        ids, content, first = np.frombuffer(rows.column("docs").drop_null()[0].as_py(), np.int64).reshape(3, -1)
        empty = np.append(first[1:] == first[:-1], False)
        at = np.flatnonzero(~empty)
        doc = at[np.searchsorted(first[at], places, "right") - 1]
        new = np.ones(len(places) + 1, bool)
        new[1:-1] = (np.diff(places) > window) | (doc[1:] != doc[:-1])
        begin = np.flatnonzero(new[:-1])
        spans = np.stack([places[begin], places[np.flatnonzero(new[1:])] + window], 1) - first[doc[begin], None]
        cuts = np.flatnonzero(np.diff(doc[begin], prepend=-1, append=-1))
        owner = doc[begin][cuts[:-1]]
        packed = [spans[a:b].astype("<i4").tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
        return pa.table({"doc_id": ids[owner], "content": content[owner], "spans": pa.array(packed, pa.binary())})

    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"), "text", F.xxhash64("text").alias("content"))
    found = keyed.mapInArrow(hash_windows, _PACKED).groupBy("bucket").applyInArrow(match, "chunk long, docs binary, places binary")
    return found.groupBy("chunk").applyInArrow(merge, "doc_id long, content long, spans binary").dropDuplicates(["doc_id", "content"])


def remove_repeated(docs: DataFrame, window: int = 35) -> DataFrame:
    """``doc_id``, ``text`` without its repeated passages, ``n_words`` before and ``n_removed``, for every row of ``docs``.

    Every word covered by a repeated window goes (see :func:`repeated_spans`);
    all windows are judged on the input. The kept words are joined by one
    space. A null text counts as empty. Other columns are not read.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(*text_bytes(part.column("text")))
                keep = np.zeros(len(words.starts) + 1, np.int64)
                for first, spans in zip(words.first, part.column("spans").to_pylist(), strict=False):
                    if spans:
                        a, b = np.frombuffer(spans, "<i4").reshape(-1, 2).T + first
                        keep[a] += 1
                        keep[b] -= 1
                keep = np.cumsum(keep[:-1]) == 0
                kept = np.concatenate([[0], np.cumsum(keep)])[words.first]
                raw = words.data.tobytes()
                texts = [raw[a:b] for a, b in zip(words.starts[keep].tolist(), words.ends[keep].tolist(), strict=True)]
                texts = [b" ".join(texts[a:b]).decode() for a, b in zip(kept, kept[1:], strict=False)]
                n = np.diff(words.first)
                columns = [part.column("doc_id"), pa.array(texts, pa.string()), pa.array(n), pa.array(n - np.diff(kept))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "n_removed"])

    spans = repeated_spans(docs, window).withColumnsRenamed({"doc_id": "span_id", "content": "span_content"})
    same = (F.coalesce(F.col("doc_id"), F.lit(0)) == F.col("span_id")) & (F.xxhash64("text") == F.col("span_content"))
    joined = docs.select(F.col("doc_id").cast("long"), "text").join(spans, same, "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")
