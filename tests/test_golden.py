"""End-to-end check of the recommender on a hand-made basket set with known results."""

import pytest
from pyspark.sql import functions as F

from cartwise.plans.model import FeedTables, RecommenderParams
from tests import fixtures

PARAMS = RecommenderParams(
    class_min_support=0.25, class_min_confidence=0.8, subclass_min_support=0.25, subclass_min_confidence=0.8
)


@pytest.fixture(scope="module")
def tables(spark):
    return FeedTables(fixtures.basket_lines(spark), None, fixtures.taxonomy_lines(spark))


def _lists(df):
    out = {}
    for r in df.orderBy("customer_id", "rank").collect():
        score = None if r.score is None else round(r.score, 6)
        out.setdefault(r.customer_id, []).append((r.product, score))
    return out


def test_population(tables):
    model = tables.model(PARAMS)
    row = model.population.collect()[0]
    assert (row.n_baskets, row.n_customers) == (7, 4)


def test_rules(tables):
    model = tables.model(PARAMS)
    sub = {(r.lhs, r.rhs) for r in model.subclass_rules.collect()}
    cls = {(r.lhs, r.rhs) for r in model.class_rules.collect()}
    assert sub == {("Rolls", "Milk"), ("Soft", "Beer")}
    assert cls == {("Bakery", "Dairy")}


def test_vocabulary_and_means(tables):
    model = tables.model(PARAMS)
    vocab = [(r.subclass, r.frequency) for r in model.vocabulary.orderBy("position").collect()]
    assert vocab == [("Beer", 4), ("Milk", 4), ("Rolls", 2), ("Soft", 2), ("Bread", 1), ("Cheese", 1), ("Yogurt", 1)]
    means = {r.subclass: round(r.mean_share, 6) for r in model.means.collect()}
    assert means == {"Beer": 0.266667, "Milk": 0.270833, "Rolls": 0.145833, "Soft": 0.133333, "Bread": 0.05, "Cheese": 0.05, "Yogurt": 0.083333}


def test_weights_direction_and_precedence(tables):
    model = tables.model(PARAMS)
    w = {(r.subclass, r.dimension): r.weight for r in model.weights.collect()}
    assert w[("Milk", "Rolls")] == 1.0
    assert ("Rolls", "Milk") not in w
    assert w[("Beer", "Soft")] == 0.5
    assert not any(s == "Dog" for s, _ in w)


def test_recommendations(tables):
    assert _lists(tables.model(PARAMS).recommendations) == fixtures.EXPECTED


def test_report_path_agrees(tables):
    model = tables.model(PARAMS)
    via_grid = model.diversified.filter(F.col("accepted_rank") <= 10).withColumnRenamed("accepted_rank", "rank")
    assert _lists(via_grid) == fixtures.EXPECTED


def test_class_cap_three(tables):
    from dataclasses import replace

    model = tables.model(replace(PARAMS, class_cap=3))
    lists = _lists(model.recommendations)
    assert [p for p, _ in lists[4]] == fixtures.EXPECTED_CLASS_CAP_3_CUSTOMER_4
    for c in (1, 2, 3):
        assert lists[c] == fixtures.EXPECTED[c]
