import math
from collections import Counter
from itertools import permutations

from cartwise.operators import rules as R
from cartwise.operators import scoring as S

BASKETS = {1: "abc", 2: "ab", 3: "ab", 4: "cd", 5: "cd", 6: "e", 7: "ad"}


def items(spark):
    classes = {"a": "X", "b": "X", "c": "X", "d": "Y", "e": "Y"}
    rows = [(b, b % 3, p, f"sub {p}", classes[p]) for b, ps in BASKETS.items() for p in ps]
    return spark.createDataFrame(rows, "basket_id long, customer_id long, product string, subclass string, class string")


def test_companions_match_counting_pairs(spark):
    held = Counter(p for ps in BASKETS.values() for p in ps)
    pairs = Counter(pair for ps in BASKETS.values() for pair in permutations(ps, 2))
    found = {(r.product, r.companion): r for r in R.companions(items(spark)).collect()}
    assert set(found) == {pair for pair, n in pairs.items() if n > 1}
    for (a, b), r in found.items():
        assert r.pair_count == pairs[a, b] and math.isclose(r.similarity, pairs[a, b] / math.sqrt(held[a] * held[b]))


def test_popular_products_respect_the_caps(spark):
    customers = spark.createDataFrame([(70,), (71,)], "customer_id long")
    found = sorted(map(tuple, S.popular_products(customers, items(spark)).collect()))
    buyers = {p: len({b % 3 for b, ps in BASKETS.items() if p in ps}) for p in "abcde"}
    ranked = sorted(buyers, key=lambda p: (-buyers[p], p))
    classes = {"a": "X", "b": "X", "c": "X", "d": "Y", "e": "Y"}
    kept = [p for i, p in enumerate(ranked) if sum(classes[q] == classes[p] for q in ranked[:i]) < 2]
    best = [(i, p, f"sub {p}", classes[p], buyers[p]) for i, p in enumerate(kept, 1)]
    assert found == [(c, *row) for c in (70, 71) for row in best]


def test_pairs_of_thousands_of_items(spark):
    baskets = [[f"i{(7 * b + k * k) % 6000}" for k in range(6)] for b in range(3000)]
    sets = spark.createDataFrame([(b, sorted(set(x)), ["c"]) for b, x in enumerate(baskets)], "basket_id long, subclasses array<string>, classes array<string>")
    expected = Counter(pair for x in baskets for pair in permutations(set(x), 2))
    found = R.item_pair_counts(sets).filter("level = 'subclass'").collect()
    assert {(r.lhs, r.rhs): r.pair_count for r in found} == expected
