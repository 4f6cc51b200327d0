"""Mining queries against brute-force enumeration on small made-up basket sets."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from cartwise.operators import reports as Rep
from cartwise.operators import rules as R


def _sets(seed, n=60, items=6):
    rnd = random.Random(seed)
    names = [f"s{i}" for i in range(items)]
    rows = []
    for b in range(n):
        k = rnd.randint(1, items)
        chosen = sorted(rnd.sample(names, k))
        rows.append((b, chosen, sorted({c[:1] + str(int(c[1:]) % 2) for c in chosen})))
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(rows, "basket_id long, subclasses array<string>, classes array<string>")


def _brute_itemsets(transactions, min_support):
    bound = math.ceil(min_support * len(transactions))
    universe = sorted({i for t in transactions for i in t})
    out = {}
    for size in range(1, len(universe) + 1):
        for combo in itertools.combinations(universe, size):
            freq = sum(1 for t in transactions if set(combo) <= set(t))
            if freq >= bound:
                out[combo] = freq
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_frequent_itemsets_equal_enumeration(spark, seed):
    rows = _sets(seed)
    got = {
        (r.level, tuple(r.itemset)): r.freq for r in R.frequent_itemsets(_frame(spark, rows), min_support=0.2).collect()
    }
    want = {}
    for level, col in (("subclass", 1), ("class", 2)):
        for itemset, freq in _brute_itemsets([r[col] for r in rows], 0.2).items():
            want[(level, itemset)] = freq
    assert got == want


def test_association_rules_equal_enumeration(spark):
    rows = _sets(3)
    got = {
        (tuple(r.antecedent), r.consequent[0]): round(r.confidence, 9)
        for r in R.association_rules(_frame(spark, rows), 0.2, 0.5, levels=(R.SUBCLASS,)).collect()
    }
    itemsets = _brute_itemsets([r[1] for r in rows], 0.2)
    want = {}
    for s, freq in itemsets.items():
        if len(s) < 2:
            continue
        for c in s:
            ante = tuple(x for x in s if x != c)
            conf = freq / itemsets[ante]
            if conf >= 0.5:
                want[(ante, c)] = round(conf, 9)
    assert got == want


def test_rule_predictions_equal_direct_application(spark):
    rows = _sets(4)
    sets = _frame(spark, rows)
    rules = R.association_rules(sets, 0.2, 0.5, levels=(R.SUBCLASS,))
    rule_list = [(set(r.antecedent), r.consequent[0]) for r in rules.collect()]
    got = {r.basket_id: r.prediction for r in R.basket_rule_predictions(sets, rules).collect()}
    for b, subclasses, _ in rows:
        have = set(subclasses)
        want = sorted({c for a, c in rule_list if a <= have} - have)
        assert got[b] == want


def test_sampled_rules_equal_rules_of_the_sample(spark):
    rows = _sets(5, n=200)
    sets = _frame(spark, rows)
    sample = R.sample_baskets(sets, 0.5, seed=7)
    kept = {r.basket_id for r in sample.collect()}
    assert 0 < len(kept) < len(rows)
    again = {r.basket_id for r in R.sample_baskets(sets, 0.5, seed=7).collect()}
    assert kept == again
    n = len(kept)
    got = {(r.lhs, r.rhs) for r in R.pair_rules(sample, R.SUBCLASS, F.lit(n), 0.1, 0.4).collect()}
    trans = [r[1] for r in rows if r[0] in kept]
    counts = {}
    for t in trans:
        for i in t:
            counts[i] = counts.get(i, 0) + 1
    want = set()
    for a in counts:
        for b in counts:
            if a != b:
                pc = sum(1 for t in trans if a in t and b in t)
                if pc >= math.ceil(0.1 * n) and pc / counts[a] >= 0.4:
                    want.add((a, b))
    assert got == want


def test_quantiles_within_one_percent_of_rank(spark):
    rnd = random.Random(9)
    rows = []
    for b in range(3000):
        channel = "store" if b % 3 else "web"
        for p in range(rnd.randint(1, 40) if channel == "store" else rnd.randint(1, 8)):
            rows.append((b, 1, f"p{p}", "s", "c", channel))
    cat = spark.createDataFrame(rows, "basket_id long, customer_id long, product string, subclass string, class string, channel string")
    got = {(r.channel, r.q): r.value for r in Rep.approx_basket_size_quantiles(cat).collect()}
    sizes = {}
    for b, *_rest, channel in rows:
        sizes.setdefault(channel, {}).setdefault(b, 0)
        sizes[channel][b] += 1
    for channel, per in sizes.items():
        ordered = sorted(per.values())
        n = len(ordered)
        for q in (0.5, 0.9, 0.99):
            v = got[(channel, q)]
            lo = sum(1 for s in ordered if s < v)
            hi = sum(1 for s in ordered if s <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_distinct_customers_exact_when_small(spark):
    rows = [(b, b % 50 if s == "small" else b, "p", s, "c") for b in range(5000) for s in ("small", "large")]
    cat = spark.createDataFrame(rows, "basket_id long, customer_id long, product string, subclass string, class string")
    got = {r.subclass: r.customers for r in Rep.approx_customers_per_subclass(cat).collect()}
    assert got["small"] == 50
    assert abs(got["large"] - 5000) <= 0.05 * 5000
