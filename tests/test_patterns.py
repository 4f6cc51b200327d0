"""Closed itemsets and purchase sequences against plain enumeration of random rows."""

import random
from collections import defaultdict
from itertools import combinations, permutations
from math import ceil

from cartwise.operators import rules


def test_closed_itemsets_match_enumeration(spark):
    pick = random.Random(3)
    baskets = [{x for x in "abcdef" if pick.random() < 0.55} | ({"a", "b"} if i % 3 else set()) for i in range(60)]
    baskets = [b for b in baskets if b]
    count = {s: sum(set(s) <= b for b in baskets) for k in range(2, 7) for s in combinations("abcdef", k)}
    frequent = {s: n for s, n in count.items() if n >= ceil(0.2 * len(baskets))}
    want = set()
    for s, n in frequent.items():
        larger = [m for t, m in frequent.items() if set(s) < set(t)]
        if n not in larger:
            want.add(("letters", s, len(s), n, not larger))
    sets = spark.createDataFrame([("letters", sorted(b)) for b in baskets], "level string, items array<string>")
    found = rules.closed_itemsets(sets, 0.2).collect()
    assert {(r.level, tuple(r.itemset), r.size, r.freq, r.maximal) for r in found} == want
    assert rules.closed_itemsets(sets.limit(0)).count() == 0


def test_purchase_sequences_match_a_plain_count(spark):
    pick = random.Random(4)
    rows = [(c, pick.choice("vwxyz"), pick.randint(0, 6)) for c in range(40) for _ in range(pick.randint(1, 9))]
    rows += [(99, s, 1) for s in "vwxyz"] * 50  # everything at one moment, many times
    first = defaultdict(dict)
    for c, s, t in rows:
        first[c][s] = min(t, first[c].get(s, t))
    follow = lambda seq: sum(all(s in f for s in seq) and all(f[a] < f[b] for a, b in zip(seq, seq[1:], strict=False)) for f in first.values())
    want = {}
    for k in range(2, 6):
        for seq in permutations("vwxyz", k):
            if (n := follow(seq)) >= ceil(0.1 * len(first)):
                want[seq] = (n, n / len(first), n / follow(seq[:-1]))
    purchases = spark.createDataFrame(rows, "customer_id long, subclass string, event_ts int").selectExpr("customer_id", "subclass", "timestamp_seconds(event_ts) AS event_ts")
    found = rules.purchase_sequences(purchases, 0.1)
    assert {tuple(r.sequence): (r.customers, r.support, r.confidence) for r in found.collect()} == want
    assert rules.purchase_sequences(purchases.limit(0)).count() == 0


def test_many_subclasses_at_one_moment_make_no_more_sequences(spark):
    rows = [(c, f"s{i:02d}", 1) for c in range(5) for i in range(24)] + [(c, "later", 2) for c in range(5)]
    purchases = spark.createDataFrame(rows, "customer_id long, subclass string, at int").selectExpr("customer_id", "subclass", "timestamp_seconds(at) AS event_ts")
    found = {(*r.sequence, r.customers, r.confidence) for r in rules.purchase_sequences(purchases, 0.5).collect()}
    assert found == {(f"s{i:02d}", "later", 5, 1.0) for i in range(24)}
