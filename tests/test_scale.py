"""Plans that must not move or broadcast what grows with the baskets."""

import os
from dataclasses import replace

import pytest

from cartwise.operators import rules as R
from cartwise.operators import scoring as S
from cartwise.plans import jobs
from cartwise.plans.model import BasketModel, RecommenderParams
from cartwise.session import stage_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_predictions_broadcast_the_rules_not_the_baskets(spark):
    sets = stage_table(spark.createDataFrame([(1, ["a", "b"]), (2, ["c"])], "basket_id long, subclasses array<string>"))
    rules = spark.createDataFrame(spark.sparkContext.parallelize([(["a"], ["c"]), (["c"], ["b"])]), "antecedent array<string>, consequent array<string>")
    found = R.basket_rule_predictions(sets, rules)
    assert "BuildRight" in _plan(found) and "BuildLeft" not in _plan(found)
    assert {r.basket_id: r.prediction for r in found.collect()} == {1: ["c"], 2: ["b"]}


def test_itemsets_of_long_baskets_match_a_plain_count(spark):
    baskets = [[f"i{k:02d}" for k in range(60) if (k * k + b) % 3] for b in range(40)]
    found = R._itemsets(spark.createDataFrame([(b,) for b in baskets], "items array<string>"), 0.99).collect()
    assert {(tuple(r.itemset), r.freq) for r in found} == {((i,), 40) for i in sorted(set.intersection(*map(set, baskets)))}
    assert R._larger([(0, 1), (0, 2), (1, 2), (1, 3)]) == [(0, 1, 2)]


def test_product_pairs_are_shuffled_by_number(spark):
    rows = [(b, 1, p, "s", "c") for b in range(3) for p in ("tea", "milk")]
    found = R.companions(spark.createDataFrame(rows, "basket_id long, customer_id long, product string, subclass string, class string"))
    assert {(r.product, r.companion, r.pair_count) for r in found.collect()} == {("tea", "milk", 3), ("milk", "tea", 3)}
    numbers = spark.createDataFrame([([1, 2],), ([1, 2],), ([2],)], "items array<long>")
    assert {tuple(r) for r in R.sorted_pairs(numbers, "long").collect()} == {(1, 1, 2), (1, 2, 2), (2, 2, 3)}


@pytest.mark.parametrize("table", ["candidates", "ranked", "diversified"])
def test_products_of_a_customer_are_not_moved_between_tasks(spark, data_root, table):
    plan = _plan(getattr(jobs._model(spark, os.path.join(data_root, "sf0.001")), table))
    top = plan[: plan.index("BroadcastHashJoin [subclass")]  # what follows the join with the products
    assert "Exchange" not in top


def test_products_of_a_customer_stay_in_their_task_with_a_large_catalogue(spark):
    scores = spark.createDataFrame([(1, "tea", 0.5, ["green"]), (2, "tea", 0.25, None)], "customer_id long, subclass string, score double, bought array<string>")
    products = spark.createDataFrame([("green", "tea", "drinks"), ("black", "tea", "drinks")], "product string, subclass string, class string")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "1")  # any catalogue is larger
    try:
        ranked = S.rank_products(S.exclude_purchased(S.cosine_scores(scores.repartition(3, "customer_id"), products)))
        assert _plan(ranked).count("Exchange hashpartitioning") == 1
        assert {(r.customer_id, r.rank, r.product) for r in ranked.collect()} == {(1, 1, "black"), (2, 1, "black"), (2, 2, "green")}
    finally:
        spark.conf.set(limit, before)


def test_few_subclasses_of_a_customer_are_ranked(spark):
    names = [(f"s{i:02d}", f"c{i // 10}") for i in range(40)]
    taxonomy = spark.createDataFrame([(f"{s}-{n}", s, c) for s, c in names for n in "ab"], "product string, subclass string, class string")
    rows = [(b, b, f"{s}-a", s, c) for b in range(3) for s, c in names[b::2]] + [(9, 0, "s00-b", "s00", "c0")]
    items = spark.createDataFrame(rows, "basket_id long, customer_id long, product string, subclass string, class string")
    model = BasketModel(items, taxonomy, replace(RecommenderParams(), use_rules=False, list_size=5))
    assert model.positives.count() == 120  # each customer scores above zero everywhere
    prefixes = S.purchase_prefix(model.history, model.slots)
    few = S.leading_subclasses(model.vectors, prefixes, model.weights, model.fillers, model.slots, 1, 2)
    assert few.count() < 100
    assert few.filter("subclass = 's00' and customer_id = 0").isEmpty()  # bought out
    listed = {tuple(r)[:3] for r in model.recommendations.select("customer_id", "rank", "product").collect()}
    full = model.diversified.filter("accepted_rank <= 5").select("customer_id", "accepted_rank", "product")
    assert listed == {tuple(r) for r in full.collect()} and len(listed) == 15


def test_explained_terms_stay_with_their_customer(spark):
    vectors = stage_table(spark.createDataFrame([(1, "tea", 2.0), (1, "milk", 1.0)], "customer_id long, subclass string, value double"))
    weights = stage_table(spark.createDataFrame([("tea", "tea", 1.0), ("tea", "milk", 0.5)], "subclass string, dimension string, weight double"))
    lists = stage_table(spark.createDataFrame([(1, 1, "green", "tea")], "customer_id long, rank int, product string, subclass string"))
    found = S.explain_recommendations(lists, vectors, weights.repartition(2))
    assert "ResolvedHint (strategy=broadcast)" in found._jdf.queryExecution().analyzed().toString()
    assert [(r.top_dimension, r.contribution) for r in found.collect()] == [("tea", 0.8)]


def test_unpurchased_products_need_no_shuffle_of_the_grid(spark, data_root):
    model = jobs._model(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(model.candidates)
    assert "Exchange hashpartitioning" not in plan[: plan.index("MapInArrow")]  # from there on, rows are customers times subclasses
    bought = {(r.customer_id, r.product) for r in model.history.collect()}
    everything = {(r.customer_id, r.product) for r in model.cosine_scores.select("customer_id", "product").collect()}
    assert {(r.customer_id, r.product) for r in model.candidates.select("customer_id", "product").collect()} == everything - bought


def test_pairs_of_few_items_are_counted_in_one_table(spark, monkeypatch):
    rows = [(1, ["a", "b", "c"]), (2, ["a", "b"]), (3, ["b", "rare"])]
    sets = stage_table(spark.createDataFrame(rows, "basket_id long, subclasses array<string>"))
    found = R.cooccurrence(sets, {R.SUBCLASS: R.F.lit(2)})
    assert _plan(found).count("MapInArrow") == 1  # not once more for the pairs turned round
    want = {("subclass", "a", "a", 2), ("subclass", "b", "b", 3), ("subclass", "a", "b", 2), ("subclass", "b", "a", 2)}
    assert {tuple(r) for r in found.collect()} == want
    monkeypatch.setattr(R, "TABLE_ITEMS", 1)
    assert {tuple(r) for r in R.cooccurrence(sets, {R.SUBCLASS: R.F.lit(2)}).collect()} == want
