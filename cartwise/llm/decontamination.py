"""Documents that contain benchmark items, exactly or with small edits."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.words import ALPHANUMERIC, find_words, mix, range_hashes, slices, text_bytes

#: Steps of a walk, and the steps whose symbols make up a key, for each repetition.
STEPS = 10
SAMPLES = ((0, 2, 4, 6, 9), (0, 1, 3, 5, 8), (0, 2, 3, 7, 9))
#: Walks over fewer words of an item are not indexed unless it has no better: a few frequent words occur everywhere.
FAR = 6
#: Items searched in one pass over the documents, which bounds the index that each task gets.
ITEMS_PER_PASS = 20_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FILTER_BITS = 20


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for each word (letters and digits, ASCII case ignored), and each text's first word."""
    data, offsets = text_bytes(texts)
    words = find_words(_LOWER[data], offsets, ALPHANUMERIC)
    return range_hashes(words.data + np.uint64(1), words.starts, words.ends), words.first


def walk_keys(codes: np.ndarray, repetition: int) -> tuple[np.ndarray, np.ndarray]:
    """The sampled symbols of the random walk that starts at each word, as one hash, and how far the walk gets.

    This is the embedding of edit distance into Hamming distance: step j puts
    out the current word, then moves on by one word or stays, as a random bit of
    (repetition, j, word) says. After an edit, two walks soon fall into step again.
    """
    padded = np.append(codes, np.zeros(STEPS, np.uint64))
    moves = mix(padded ^ np.uint64((repetition + 1) * 0x9E3779B97F4A7C15 & (2**64 - 1)))
    at, key = np.arange(len(codes)), np.zeros(len(codes), np.uint64)
    for step in range(max(SAMPLES[repetition]) + 1):
        if step in SAMPLES[repetition]:
            key = key * np.uint64(0x9E3779B97F4A7C15) + padded[at]
            key ^= key >> np.uint64(29)
        at += (moves[at] >> np.uint64(step) & np.uint64(1)).astype(np.int64)
    return key, at - np.arange(len(codes))


def run_keys(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each word on."""
    padded, key = np.append(codes, np.zeros(length, np.uint64)), np.zeros(len(codes), np.uint64)
    for step in range(length):
        key = key * np.uint64(0x9E3779B97F4A7C15) + padded[step : step + len(codes)]
        key ^= key >> np.uint64(29)
    return key


def edit_search(item: list[int], text: list[int], most: int) -> tuple[int, int] | None:
    """Least edit distance, at most ``most``, of ``item`` to any stretch of ``text``, and that stretch's end.

    Bit-parallel dynamic programming: bit i of the masks tells whether row i of
    the current column is one more or one less than the row above.
    """
    masks: dict[int, int] = {}
    for i, word in enumerate(item):
        masks[word] = masks.get(word, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance, best = full, 0, len(item), None
    for end, word in enumerate(text, 1):
        same = masks.get(word, 0)
        diagonal = ((same & up) + up ^ up) | same | down
        right_up, right_down = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = right_down | ~(diagonal | right_up) & full, right_up & diagonal
        if distance <= most and (best is None or distance < best[0]):
            best = distance, end
    return best


@dataclass
class ItemIndex:
    """Benchmark items by the keys of walks from their words and of runs of words, one of which every allowed copy keeps."""

    ids: np.ndarray
    codes: list[np.ndarray]
    most: list[int]
    lengths: list[int]
    keys: list[np.ndarray]
    item: list[np.ndarray]
    offset: list[np.ndarray]
    seen: list[np.ndarray]

    @classmethod
    def build(cls, ids: list[int], texts: list[str], similarity: float) -> ItemIndex:
        codes, first = word_codes(pa.array(texts, pa.string()))
        codes = np.split(codes, first[1:-1])
        index = cls(np.array(ids, np.int64), codes, [int(len(c) * (1 - similarity) + 1e-9) if len(c) >= STEPS else 0 for c in codes], [], [], [], [], [])
        for repetition in range(len(SAMPLES)):
            walks = [[x[: max(len(c) - STEPS + 1, 0)] for x in walk_keys(c, repetition)] for c in codes]  # those that stay inside
            offset = [np.flatnonzero(far >= min(FAR, far.max(initial=0))) for _, far in walks]
            item = np.repeat(np.arange(len(walks)), list(map(len, offset)))
            index._add(np.concatenate([keys[at] for (keys, _), at in zip(walks, offset, strict=True)]), item, np.concatenate(offset))
        runs: dict[int, list[tuple[int, int]]] = {}
        for i, (c, most) in enumerate(zip(codes, index.most, strict=True)):
            cuts = [len(c) * k // (most + 1) for k in range(most + 2)]  # fewer edits than runs leave one run whole
            for start, end in zip(cuts, cuts[1:], strict=False):
                if end > start:
                    runs.setdefault(min(end - start, STEPS), []).append((i, start))
        for length, places in sorted(runs.items()):
            index.lengths.append(length)
            item, offset = np.array(places).T
            index._add(np.array([run_keys(codes[i][at : at + length], length)[0] for i, at in places], np.uint64), item, offset)
        return index

    def _add(self, keys: np.ndarray, item: np.ndarray, offset: np.ndarray) -> None:
        order = np.argsort(keys, kind="stable")
        seen = np.zeros(1 << _FILTER_BITS, bool)
        seen[keys >> np.uint64(64 - _FILTER_BITS)] = True
        for part, x in ((self.keys, keys), (self.item, item), (self.offset, offset)):
            part.append(x[order])
        self.seen.append(seen)

    def candidates(self, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Distinct (item, word at which it would start, text) whose keys meet a key of the text, one in four neighbouring places."""
        found = []
        own = [walk_keys(codes, r)[0] for r in range(len(SAMPLES))] + [run_keys(codes, n) for n in self.lengths]
        for mine, keys, item, offset, seen in zip(own, self.keys, self.item, self.offset, self.seen, strict=True):
            at = np.flatnonzero(seen[mine >> np.uint64(64 - _FILTER_BITS)])
            low, high = (np.searchsorted(keys, mine[at], side) for side in ("left", "right"))
            n = high - low
            entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            at = np.repeat(at, n)
            found.append(np.stack([item[entry], (at - offset[entry]) // 4 * 4, np.searchsorted(first, at, "right") - 1], 1))
        return np.unique(np.concatenate(found), axis=0)


def find_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, least_words: int = 1) -> DataFrame:
    """Benchmark items found in documents: one row per ``doc_id`` and ``item_id`` with ``distance``, ``start`` and ``end``.

    An item is found where at most ``1 - similarity`` of its words must be
    inserted, deleted or replaced to get a stretch of the document; ``start``
    and ``end`` are about its first and past its last word. Words are runs of
    letters and digits, ASCII case is ignored.

    Candidates come from locality-sensitive hashing: in each of several
    repetitions a random walk embeds the :data:`STEPS` words from each word on,
    and a few sampled steps of it form the key. Walks can miss copies with many
    edits, so each item is also cut into one run of words more than the edits
    allowed: every copy keeps at least one run whole and is found by it. Each
    candidate is then verified by its true edit distance.

    Items under :data:`STEPS` words are found only as exact copies, and those
    under ``least_words`` words are not searched. The documents are read once for every
    :data:`ITEMS_PER_PASS` items and never shuffled or sent to the driver. Null
    texts and ids match nothing and are skipped; equal items of several ids are each reported.
    """
    items = benchmark.filter("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    passes = items.count() // ITEMS_PER_PASS + 1
    schema = "doc_id long, item_id long, distance int, start int, end int"
    docs = docs.filter("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    result = docs.sparkSession.createDataFrame([], schema)

    def search(index: ItemIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    codes, first = word_codes(part.column("text"))
                    best: dict[tuple[int, int], tuple[int, int, int]] = {}
                    for item, start, doc in index.candidates(codes, first).tolist():
                        wanted, most = index.codes[item], index.most[item]
                        if best.get((doc, item), (1,))[0] == 0:
                            continue
                        a, b = max(start - most, first[doc]), min(start + 4 + len(wanted) + most, first[doc + 1])
                        hit = edit_search(wanted.tolist(), codes[a:b].tolist(), most)
                        if hit and hit[0] < best.get((doc, item), (most + 1,))[0]:
                            end = int(a + hit[1] - first[doc])
                            best[doc, item] = hit[0], max(end - len(wanted), 0), end
                    ids = part.column("doc_id").to_numpy()
                    rows = [(int(ids[d]), int(index.ids[i]), *x) for (d, i), x in best.items()]
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], arrow_schema)

        return run

    names = ["doc_id", "item_id", "distance", "start", "end"]
    arrow_schema = pa.schema([(n, pa.int64() if n.endswith("_id") else pa.int32()) for n in names])
    for number in range(passes):
        chosen = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        codes = [(r.item_id, r.text) for r in chosen]
        sizes = np.diff(word_codes(pa.array([t for _, t in codes], pa.string()))[1])
        codes = [x for x, n in zip(codes, sizes, strict=True) if n >= max(least_words, 1)]
        if codes:
            result = result.union(docs.mapInArrow(search(ItemIndex.build(*map(list, zip(*codes, strict=True)), similarity)), schema))
    return result.groupBy("doc_id", "item_id").agg(F.min(F.struct("distance", "start", "end")).alias("m")).select("doc_id", "item_id", "m.*")
