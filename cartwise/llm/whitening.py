"""Whitening of embeddings by covariances recovered from exact variances of sums of dimensions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.session import stage_table

#: An entry c counts as the whole number floor(SCALE * c) + SHIFT, so that all sums are exact.
SCALE, SHIFT = 1024, 100_000
#: From this size on an entry counts as not finite: its squares would outgrow 38 digits.
LARGEST = 2.0**40
#: Up to this distance from the centre, the squares of an Arrow batch of rows add up within 64 bits.
NARROW = 2**22
#: Components with less than this part of all variance are rounding noise.
LEAST_PART = 1e-13

RESULT = "vec_id long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>"


def whole_entries(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the entries as whole numbers, of every vector without null or non-finite entries."""
    small = lambda c: F.abs(c) < LARGEST  # not so for NaN, which is above every number
    x = F.transform("embedding", lambda c: F.when(small(c), F.floor(c.cast("double") * SCALE).cast("long") + SHIFT))
    return vectors.select(F.col("vec_id").cast("long"), x.alias("x")).filter(F.col("x").isNotNull() & ~F.exists("x", F.isnull))


def _centred(x: pa.ListArray, centre: np.ndarray) -> np.ndarray:
    """One row per vector, minus ``centre``; Python's unbounded integers where 64 bits might not hold the squares."""
    ends = x.offsets.to_numpy().astype(np.int64)
    lengths = np.diff(ends)
    y = np.full((len(x), len(centre)), SHIFT, np.int64)
    places = np.arange(ends[-1] - ends[0]) - np.repeat(ends[:-1] - ends[0], lengths)
    y[np.repeat(np.arange(len(x)), lengths), places] = x.values.to_numpy()[ends[0] : ends[-1]]
    y -= centre
    return y if np.abs(y).max(initial=0) < NARROW else y.astype(object)


def _sums(entries: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors and the sum of each dimension."""
    n = entries.count()
    cells = entries.select(F.posexplode("x").alias("dimension", "x"))
    rows = cells.groupBy("dimension").agg(F.sum(F.col("x").cast("decimal(28,0)")).alias("total"), F.count("*").alias("n"))
    return n, [int(r.total) + (n - r.n) * SHIFT for r in rows.orderBy("dimension").collect()]


def _squares(entries: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Exact sums over all vectors of y_i ** 2, on the diagonal, and of (y_i + y_j) ** 2, y being x - ``centre``."""
    above = np.triu_indices(len(centre))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre), len(centre)), object)
        for batch in batches:
            y = _centred(batch.column("x"), centre)
            for i in range(len(centre)):
                total[i, i] += int((y[:, i] ** 2).sum())
                total[i, i + 1 :] += ((y[:, i : i + 1] + y[:, i + 1 :]) ** 2).sum(axis=0).astype(object)
        cells = pa.array(total[above].tolist(), pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([*map(pa.array, (a.astype(np.int32) for a in above)), cells], ["i", "j", "squares"])

    found = np.zeros((len(centre), len(centre)), object)
    parts = entries.select("x").mapInArrow(add, "i int, j int, squares decimal(38,0)")
    for row in parts.groupBy("i", "j").agg(F.sum("squares").alias("squares")).collect():
        found[row.i, row.j] = int(row.squares)
    return found


def covariance(n: int, sums: list[int], squares: np.ndarray) -> np.ndarray:
    """Covariance matrix from the sums of y and the exact squares of :func:`_squares`.

    cov(a, b) = (var(a + b) - var(a) - var(b)) / 2. Every variance is a whole
    number over n ** 2, so nothing is lost before the last division.
    """
    s = np.array(sums, object)
    alone = n * squares.diagonal() - s * s
    both = n * squares - (s[:, None] + s[None, :]) ** 2
    twice = both - alone[:, None] - alone[None, :]
    result = np.zeros(squares.shape)
    for i in range(len(s)):
        result[i, i] = alone[i] / n**2
        for j in range(i + 1, len(s)):
            result[i, j] = result[j, i] = twice[i, j] / (2 * n**2)
    return result


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Project every vector on the leading principal components, each scaled to variance 1.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of numbers; other
    columns are not read. One row per vector, repeated ids included: ``n``, the
    vectors used; ``deviation``, the exact sum over dimensions of
    (n * x - S) ** 2, S being a dimension's sum; ``whitened`` and ``explained``,
    the coordinate on each component and its part of all variance.

    Vectors that are null or hold null or non-finite entries have no row. What
    a vector lacks against the longest counts as entries of 0. There are fewer
    components where the data have fewer directions, none if all vectors are
    equal. No vectors give no rows. Tasks return one sum per pair of
    dimensions, so what reaches the driver depends on the dimensions alone.
    """
    spark = vectors.sparkSession
    entries = whole_entries(vectors)
    n, totals = _sums(entries)
    if not totals:
        return spark.createDataFrame([], RESULT)
    centre = np.array([round(t / n) for t in totals], np.int64)
    sums = [t - n * int(c) for t, c in zip(totals, centre, strict=True)]
    variances, directions = np.linalg.eigh(covariance(n, sums, _squares(entries, centre)))
    total = variances.sum()
    leading = [k for k in np.argsort(-variances)[:components] if variances[k] > LEAST_PART * total]
    scaled = directions[:, leading] / np.sqrt(variances[leading])
    explained = (variances[leading] / total).tolist()
    mean, offset, constant = np.array([s / n for s in sums]), np.array(sums, object), sum(s * s for s in sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = _centred(batch.column("x"), centre)
            whitened = (y.astype(float) - mean) @ scaled
            squares = (y * y).sum(axis=1).astype(object)
            crossed = sum(y[:, i].astype(object) * s for i, s in enumerate(offset))
            deviation = pa.array((n * n * squares - 2 * n * crossed + constant).tolist(), pa.decimal128(38, 0))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(whitened.ravel()), len(leading)).cast(pa.list_(pa.float64())) if leading else pa.array([[]] * len(y), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), deviation, lists], ["vec_id", "deviation", "whitened"])

    projected = entries.mapInArrow(project, "vec_id long, deviation decimal(38,0), whitened array<double>")
    parts = F.array(*map(F.lit, explained)).cast("array<double>")
    return projected.select("vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened", parts.alias("explained"))


def identity_error(whitened: DataFrame) -> float:
    """The largest absolute entry of the covariance matrix of ``whitened``, an array column, minus the identity; 0 without rows."""
    width = whitened.agg(F.max(F.size("whitened"))).first()[0] or 0
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    if not pairs:
        return 0.0
    found = whitened.agg(*[F.covar_pop(F.get("whitened", i), F.get("whitened", j)).alias(f"{i} {j}") for i, j in pairs]).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs, strict=True))


def whitened_components(vectors: DataFrame, components: int = 8) -> DataFrame:
    """:func:`whiten` with one row per vector and component, numbered from 1, and the measured :func:`identity_error`."""
    stored = stage_table(whiten(vectors, components))
    error = identity_error(stored)
    each = stored.select("vec_id", "n", "deviation", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "values"))
    return each.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "values.whitened", "values.explained", F.lit(error).alias("identity_error"))
