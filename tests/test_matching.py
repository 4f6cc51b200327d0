"""Similar customers and matched names against plain comparisons of everything with everything."""

import re
import unicodedata

import numpy as np

from cartwise.operators import name_matching
from cartwise.plans import jobs


def recall(rows, found, most=10):
    """Share of the entries of all exact lists that are found, after checking each similarity."""
    ids, dims = sorted({r.customer_id for r in rows}), sorted({r.subclass for r in rows})
    place, column = {c: i for i, c in enumerate(ids)}, {d: i for i, d in enumerate(dims)}
    points = np.zeros((len(ids), len(dims)))
    for r in rows:
        points[place[r.customer_id], column[r.subclass]] = r.value
    points /= np.sqrt((points**2).sum(axis=1, keepdims=True))
    cosine = (points @ points.T).round(9)
    np.fill_diagonal(cosine, 0)
    exact = -np.sort(-cosine, axis=1)[:, :most]
    lowest = np.where(exact > 0, exact, np.inf).min(axis=1)
    assert len({(r.customer_id, r.similar_customer_id) for r in found}) == len(found)
    hits = 0
    for r in found:
        i, j = place[r.customer_id], place[r.similar_customer_id]
        assert i != j and 1 <= r.rank <= most and abs(r.similarity - cosine[i, j]) < 2e-9
        hits += r.similarity >= lowest[i] - 2e-9
    return hits / (exact > 0).sum()


def test_similar_customers_of_the_feed(spark, data_root):
    rows = jobs.customer_vectors(spark, f"{data_root}/sf0.01").collect()
    assert recall(rows, jobs.similar_customers(spark, f"{data_root}/sf0.01").collect()) >= 0.9


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_names_match_as_by_comparing_all(spark):
    pick = np.random.default_rng(5)
    products = ["", "a", "ab", "tea", "Crème  fine", "whole milk 1l", "whole milk 2l", "whole milks 1l", "rolls/buns", "\U0001f34e pie"]
    items = {"x" * 5000, "zz", "b", "WHOLE  MILK 1L", "crème fin"}
    for name in products * 12:  # misspelt names made up for the test
        letters = list(name)
        for _ in range(pick.integers(1, 4)):
            at = pick.integers(0, len(letters) + 1)
            letters[at : at + pick.integers(0, 2)] = list(pick.choice(["", "a", "e", "l", "1"], 1))
        items.add("".join(letters))
    items = sorted(items)

    def fold(name):
        return re.sub("[\0- ]+", " ", unicodedata.normalize("NFC", name).lower())

    expected = set()
    for n, item in enumerate(items):
        near = [(edits(fold(item), fold(p)), p) for p in products if re.sub(r"[^0-9]", "", item) == re.sub(r"[^0-9]", "", p) and abs(len(fold(item)) - len(fold(p))) < 3]
        if near and min(near)[0] <= 2:
            expected.add((item, min(near)[1], min(near)[0], sum(e == min(near)[0] for e, _ in near), n))
    unknown = spark.createDataFrame(list(zip(items, range(len(items)))), "item string, baskets long")
    found = name_matching.match_names(unknown, spark.createDataFrame([(p,) for p in products], "product string"))
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 40
