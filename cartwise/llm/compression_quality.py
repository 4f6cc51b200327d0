"""Document quality from how well good and bad example text compresses a document."""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK = 1024
DICTIONARY_BYTES = 256 << 10


def _blocks(text: str | None) -> list[bytes]:
    raw = (text or "").encode()
    return [raw[i : i + BLOCK] for i in range(0, len(raw), BLOCK)]


class _Sizes:
    """Compressed sizes of a text under the two dictionaries."""

    def __init__(self, dictionaries: tuple[bytes, bytes]):
        self._by = []
        for raw in dictionaries:
            shared = zstandard.ZstdCompressionDict(raw)
            shared.precompute_compress(level=3)
            self._by.append(zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=False, write_content_size=False, write_dict_id=False))

    def difference(self, text: str | None) -> float:
        """(bad - good) / (bad + good) of the sizes, summed over blocks that are compressed on their own."""
        blocks = _blocks(text)
        good, bad = (sum(len(c.compress(b)) for b in blocks) for c in self._by)
        return (bad - good) / (bad + good) if blocks else 0.0


@dataclass
class CompressionClassifier:
    """Two zstandard dictionaries, and the line that turns the size difference into log-odds."""

    good: bytes
    bad: bytes
    slope: float
    offset: float

    def score(self, docs: DataFrame) -> DataFrame:
        """All columns of ``docs`` and ``score``, from 0 to 1, higher for better text.

        Reads ``text`` alone and whole. An empty or null text has no size
        difference and gets the score of that. A column ``score`` is replaced.
        """
        docs = docs.drop("score")
        model = self

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sizes = _Sizes((model.good, model.bad))
            for batch in batches:
                x = np.array([sizes.difference(t.as_py()) for t in batch.column("text")], float)
                scores = 1 / (1 + np.exp(-np.clip(model.slope * x + model.offset, -500, 500)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

        return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))


def _calibrate(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a weighted logistic regression on one value, by Newton's method with a slight pull to zero."""
    scale = x.std() or 1.0
    rows, theta = np.stack([x / scale, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ theta, -30, 30)))
        gradient = rows.T @ (weight * (p - y)) + 1e-3 * theta
        curve = (rows * (weight * p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2)
        theta -= np.linalg.solve(curve, gradient)
    return theta[0] / scale, theta[1]


def fit_classifier(docs: DataFrame, labels: DataFrame, max_per_class: int = 1500) -> CompressionClassifier:
    """Learn from ``labels`` (``doc_id``, ``quality`` 1 or 0) of ``docs``.

    At most ``max_per_class`` labelled documents of each class are read, those
    whose ids hash lowest. Half of them build the dictionaries, the other half
    calibrates the score, weighted back to the share that each class has among
    all labels. Rows with a null id, label or text are not used. Without
    examples of both classes it raises ``ValueError``.
    """
    usable = labels.filter("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").distinct()
    share = {r["quality"]: r["count"] for r in usable.groupBy("quality").count().collect()}
    picked = None
    for quality in (0, 1):
        part = usable.filter(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_class)
        picked = part if picked is None else picked.union(part)
    texts = docs.filter("text is not null").select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    rows = texts.orderBy(F.xxhash64("doc_id", "text")).limit(2 * max_per_class).collect()
    by = {q: [r["text"] for r in rows if r["quality"] == q] for q in (0, 1)}
    if min(map(len, by.values())) < 2:
        raise ValueError("labelled texts of both classes are needed")
    pick, dictionaries = random.Random(0), {}
    for quality, found in by.items():
        samples = [b for t in found[::2] if (x := _blocks(t)) for b in pick.sample(x, min(3, len(x)))]
        try:
            dictionaries[quality] = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
        except zstandard.ZstdError:  # too little text to train on: the text itself is the dictionary
            dictionaries[quality] = b"".join(samples)[:DICTIONARY_BYTES]
    sizes = _Sizes((dictionaries[1], dictionaries[0]))
    held = [(sizes.difference(t), q) for q, found in by.items() for t in found[1::2]]
    x, y = np.array(held, float).T
    weight = np.where(y == 1, share[1] / (y == 1).sum(), share[0] / (y == 0).sum())
    slope, offset = _calibrate(x, y, weight * len(y) / weight.sum())
    return CompressionClassifier(dictionaries[1], dictionaries[0], float(slope), float(offset))
