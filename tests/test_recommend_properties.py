"""Properties of the recommender on small made-up inputs and on the shared test tables."""

import os
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cartwise.operators import rules as R
from cartwise.plans import jobs
from cartwise.plans.model import FeedTables, RecommenderParams
from tests import fixtures

GOLDEN = RecommenderParams(
    class_min_support=0.25, class_min_confidence=0.8, subclass_min_support=0.25, subclass_min_confidence=0.8
)


def _lists(df):
    out = {}
    for r in df.orderBy("customer_id", "rank").collect():
        out.setdefault(r.customer_id, []).append(r.product)
    return out


def test_everything_purchased_gives_empty_list(spark):
    taxonomy = ["a, X/S1", "b, X/S2"]
    baskets = [(0, 1, "a, b"), (1, 2, "a")]
    t = FeedTables(fixtures.basket_lines(spark, baskets), None, fixtures.taxonomy_lines(spark, taxonomy))
    m = t.model(GOLDEN)
    assert _lists(m.recommendations) == {2: ["b"]}
    from cartwise.operators.reports import recommendation_lists

    lists = {r.customer_id: (r.n, r.recommendations) for r in recommendation_lists(m.recommendations, m.customers).collect()}
    assert lists[1] == (0, [])
    assert lists[2][0] == 1


def test_empty_input_keeps_schema(spark):
    t = FeedTables(fixtures.basket_lines(spark, []), None, fixtures.taxonomy_lines(spark))
    recs = t.model(GOLDEN).recommendations
    assert recs.columns == ["customer_id", "rank", "product", "subclass", "class", "score"]
    assert recs.count() == 0


def test_threshold_boundary_is_inclusive(spark):
    # 4 baskets: a and b together in 2 of them, a alone once more -> support 0.5, confidence 2/3
    taxonomy = ["a, X/A", "b, Y/B", "c, Z/C"]
    baskets = [(0, 1, "a,b"), (1, 1, "a,b"), (2, 2, "a"), (3, 2, "c")]
    t = FeedTables(fixtures.basket_lines(spark, baskets), None, fixtures.taxonomy_lines(spark, taxonomy))
    m = t.model(replace(GOLDEN, subclass_min_support=0.5, subclass_min_confidence=2 / 3))
    rules = {(r.lhs, r.rhs) for r in m.subclass_rules.collect()}
    assert ("A", "B") in rules and ("B", "A") in rules


def test_support_bound_uses_double_precision(spark):
    # ceil(0.07 * 100) is 8 in double arithmetic (7.000000000000001)
    sets = spark.createDataFrame([(i, ["s1", "s2"] if i < 7 else ["s3"], ["c"]) for i in range(100)],
                                 "basket_id long, subclasses array<string>, classes array<string>")
    rules = R.pair_rules(sets, R.SUBCLASS, F.lit(100).cast("long"), 0.07, 0.1)
    assert rules.count() == 0


def test_no_rules_uses_structure_only(spark):
    t = FeedTables(fixtures.basket_lines(spark), None, fixtures.taxonomy_lines(spark))
    m = t.model(GOLDEN.without_rules())
    weights = {r.weight for r in m.weights.collect()}
    assert weights <= {1.0, 0.5}


def _random_case(seed):
    rnd = random.Random(seed)
    classes = [f"C{i}" for i in range(rnd.randint(2, 4))]
    lines, products = [], []
    for c in classes:
        for s in range(rnd.randint(1, 3)):
            for p in range(rnd.randint(1, 3)):
                name = f"p{len(products):02d}"
                products.append(name)
                lines.append(f"{name}, {c}/{c}s{s}")
    baskets = []
    for b in range(rnd.randint(5, 25)):
        items = rnd.sample(products, rnd.randint(1, min(4, len(products))))
        baskets.append((b, rnd.randint(1, 6), ", ".join(items)))
    return lines, baskets


@pytest.mark.parametrize("seed", range(4))
def test_bounded_candidates_equal_full_ranking(spark, seed):
    lines, baskets = _random_case(seed)
    t = FeedTables(fixtures.basket_lines(spark, baskets), None, fixtures.taxonomy_lines(spark, lines))
    params = RecommenderParams(
        class_min_support=0.2, class_min_confidence=0.5, subclass_min_support=0.1, subclass_min_confidence=0.3, list_size=5
    )
    for cap in (1, 2):
        m = t.model(replace(params, subclass_cap=cap))
        fast = _lists(m.recommendations)
        full = _lists(
            m.diversified.filter(F.col("accepted_rank") <= params.list_size).withColumnRenamed("accepted_rank", "rank")
        )
        assert fast == full


def test_pair_rules_agree_with_fpgrowth(spark):
    lines, baskets = _random_case(11)
    t = FeedTables(fixtures.basket_lines(spark, baskets), None, fixtures.taxonomy_lines(spark, lines))
    m = t.model(RecommenderParams(subclass_min_support=0.1, subclass_min_confidence=0.3))
    mine = {(r.lhs, r.rhs, round(r.confidence, 9)) for r in m.subclass_rules.collect()}
    fp = R.association_rules(m.sets, 0.1, 0.3, levels=(R.SUBCLASS,)).filter(F.size("antecedent") == 1)
    theirs = {(r.antecedent[0], r.consequent[0], round(r.confidence, 9)) for r in fp.collect()}
    assert mine == theirs


def test_vocabulary_agrees_with_count_vectorizer(spark):
    from pyspark.ml.feature import CountVectorizer

    t = FeedTables(fixtures.basket_lines(spark), None, fixtures.taxonomy_lines(spark))
    m = t.model(GOLDEN)
    lists = m.categorized.groupBy("basket_id").agg(F.collect_list("subclass").alias("s"))
    vocab = CountVectorizer(inputCol="s", outputCol="v").fit(lists).vocabulary
    ours = [r.subclass for r in m.vocabulary.orderBy("position").collect()]
    assert sorted(vocab) == sorted(ours)


@pytest.fixture(scope="module")
def shared_model(spark, data_root):
    return jobs._model(spark, os.path.join(data_root, "sf0.001"))


def test_invariants_on_shared_tables(shared_model, spark):
    m = shared_model
    share_sums = m.shares.groupBy("customer_id").agg(F.sum("share").alias("t")).agg(F.min("t"), F.max("t")).first()
    assert abs(share_sums[0] - 1) < 1e-9 and abs(share_sums[1] - 1) < 1e-9
    u = m.customers.count()
    x_means = m.vectors.groupBy("subclass").agg((F.sum("value") / F.lit(u)).alias("m")).agg(F.min("m"), F.max("m")).first()
    assert abs(x_means[0] - 1) < 1e-9 and abs(x_means[1] - 1) < 1e-9
    recs = m.recommendations
    bad = recs.filter(F.col("score").isNotNull() & ((F.col("score") < 0) | (F.col("score") > 1 + 1e-12))).count()
    assert bad == 0
    assert recs.join(m.history, ["customer_id", "product"]).count() == 0
    assert recs.groupBy("customer_id", "subclass").count().filter("count > 1").count() == 0
    assert recs.groupBy("customer_id", "class").count().filter("count > 2").count() == 0
    assert recs.groupBy("customer_id").count().filter("count > 10").count() == 0


def test_recommend_plan_has_no_python_and_no_product_grid(shared_model):
    plan = shared_model.recommendations._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_repartitioned_input_changes_nothing(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    t = jobs.feed_tables(spark, base)
    shuffled = FeedTables(t.basket_lines.repartition(7), t.web_orders.repartition(3), t.taxonomy_lines.repartition(2))
    a = {tuple(r) for r in t.model().recommendations.collect()}
    b = {tuple(r) for r in shuffled.model().recommendations.collect()}
    assert a == b
