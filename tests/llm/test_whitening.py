import math

import numpy as np

from cartwise.llm import whitening


def frame(spark, vectors):
    rows = [(i, [float(c) for c in v] if v is not None else None, 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int")


def test_whitened_vectors_match_numpy(spark):
    pick = np.random.default_rng(1)
    vectors = (pick.normal(size=(200, 6)) @ pick.normal(size=(6, 6)) + 3).astype(np.float32)
    vectors[7] = vectors[3]
    odd = [None, [math.nan] * 6, [1.0, math.inf, 0, 0, 0, 0]]
    got = whitening.whitened_components(frame(spark, [*vectors, *odd]), 4).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(vectors.astype(float) * 1024).astype(int) + 100_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = ((x - x.mean(axis=0)) @ axes / np.sqrt(values))[:, ::-1][:, :4]
    found = got.whitened.to_numpy().reshape(200, 4)
    assert np.allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-8)
    assert [int(d) for d in got.deviation[::4]] == ((200 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose(got.explained[:4], values[::-1][:4] / values.sum()) and got.identity_error.max() < 1e-9


def test_large_entries_are_counted_exactly(spark):
    vectors = [[3e8, 1], [-3e8, 2], [2e8 + 0.5, 5], [7, 7]]
    x = [[math.floor(1024 * c) + 100_000 for c in v] for v in vectors]
    sums = [sum(column) for column in zip(*x, strict=True)]
    got = whitening.whiten(frame(spark, vectors)).orderBy("vec_id").collect()
    assert [int(r.deviation) for r in got] == [sum((4 * c - s) ** 2 for c, s in zip(row, sums, strict=True)) for row in x]


def test_tables_without_directions(spark):
    assert whitening.whitened_components(frame(spark, [])).count() == 0
    assert whitening.whitened_components(frame(spark, [None, []])).count() == 0
    assert whitening.whitened_components(frame(spark, [[1, 2], [1, 2]])).count() == 0
    line = whitening.whitened_components(frame(spark, [[1, 2], [2, 4], [3]])).collect()  # the last has a 0 at the end
    assert {r.component for r in line} == {1, 2} and len(line) == 6
