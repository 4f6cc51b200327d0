"""Support counts and association rules at the class and subclass level.

Mining works on the distinct item sets of categorized baskets. Item and pair
counts are all that single-antecedent rules need; pairs are counted in each
task before the shuffle. Rules with several antecedents come from the frequent
itemsets, which are grown one item at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.session import stage_table

CLASS = "class"
SUBCLASS = "subclass"
LEVEL_SETS = {CLASS: "classes", SUBCLASS: "subclasses"}

RULE_COLUMNS = ["lhs", "rhs", "pair_count", "lhs_count", "support", "confidence", "lift"]


def level_item_counts(sets: DataFrame, n_baskets: Column) -> DataFrame:
    """Basket support of every item at both levels: ``(level, item, baskets, support)``."""
    parts = [
        sets.select(F.lit(level).alias("level"), F.explode(col).alias("item"))
        for level, col in LEVEL_SETS.items()
    ]
    counts = parts[0].unionByName(parts[1]).groupBy("level", "item").agg(F.count("*").alias("baskets"))
    return counts.withColumn("support", F.try_divide(F.col("baskets"), n_baskets.cast("double")))


def _item_counts(sets: DataFrame, level: str) -> DataFrame:
    return sets.select(F.explode(LEVEL_SETS[level]).alias("item")).groupBy("item").agg(F.count("*").alias("baskets"))


#: Pairs made at once by a task.
PAIRS_AT_ONCE = 1 << 22


def sorted_pairs(baskets: DataFrame, kind: str) -> DataFrame:
    """Baskets per pair ``lhs <= rhs`` of the sorted ``items`` of type ``kind``, each item paired with itself too.

    A task counts the pairs of some thousand baskets at a time, so the shuffle
    gets each of them once, whatever the number of baskets that hold it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count, in each batch of ``items`` lists, every item with itself and with each later one of its list."""
        for batch in batches:
            lists = batch.column("items")
            items = lists.flatten().dictionary_encode()
            codes, width = items.indices.to_numpy().astype(np.int64), max(len(items.dictionary), 1)
            sizes = lists.value_lengths().to_numpy()
            after = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(codes))  # an item itself and those after it
            done = np.cumsum(after)
            start = 0
            while start < len(codes):
                end = max(np.searchsorted(done, (done[start - 1] if start else 0) + PAIRS_AT_ONCE, side="right"), start + 1)
                reach = after[start:end]
                first = np.repeat(np.arange(start, end) - (np.cumsum(reach) - reach), reach)
                pairs, counts = np.unique(np.repeat(codes[start:end], reach) * width + codes[first + np.arange(len(first))], return_counts=True)
                sides = [items.dictionary.take(pa.array(side)) for side in np.divmod(pairs, width)]
                yield pa.RecordBatch.from_arrays([*sides, pa.array(counts)], ["lhs", "rhs", "pair_count"])
                start = end

    partial = baskets.select("items").mapInArrow(count, f"lhs {kind}, rhs {kind}, pair_count long")
    return partial.repartition("lhs", "rhs").groupBy("lhs", "rhs").agg(F.sum("pair_count").alias("pair_count"))


#: Items up to this many have their pairs counted in one table by each task.
TABLE_ITEMS = 512


def _pair_table(baskets: DataFrame, names: list[str]) -> DataFrame:
    """Baskets per pair of the items ``names``, in both orders and each with itself: ``(lhs, rhs, pair_count)``.

    ``baskets`` has the distinct ``items`` of each; others than ``names`` do not
    count. A task adds up all its baskets and sends each pair once.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = pa.array(names, pa.string()), np.zeros((len(names), len(names)), dtype=np.int64)
        for batch in batches:
            lists = batch.column("items")
            code = pc.fill_null(pc.index_in(lists.flatten(), value_set=known), len(names)).to_numpy()
            held = np.zeros((batch.num_rows, len(names) + 1), dtype=np.float32)  # exact for the baskets of a batch
            held[np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy()), code] = 1
            total += (held[:, :-1].T @ held[:, :-1]).astype(np.int64)
        lhs, rhs = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([known.take(pa.array(lhs)), known.take(pa.array(rhs)), pa.array(total[lhs, rhs])], ["lhs", "rhs", "pair_count"])

    partial = baskets.select("items").mapInArrow(count, "lhs string, rhs string, pair_count long")
    return partial.groupBy("lhs", "rhs").agg(F.sum("pair_count").alias("pair_count"))


def cooccurrence(sets: DataFrame, bounds: dict[str, Column | None]) -> DataFrame:
    """Item and pair basket counts: ``(level, lhs, rhs, pair_count)``, diagonal (item counts) included.

    ``bounds`` names the levels to count and, per level, an optional minimum
    item count. Items below it leave each basket before pairs are made, so a
    long basket of rare items makes few. With minimum support s there are at
    most 1/s of the others per item of an average basket. Up to
    ``TABLE_ITEMS`` of them go to every task by name (finding them starts a Spark
    job); more are matched as one array and their pairs made basket by basket.
    """
    counted = []
    for level, bound in bounds.items():
        items, frequent = F.col(LEVEL_SETS[level]), _item_counts(sets, level)
        if bound is not None:
            frequent = frequent.filter(F.col("baskets") >= bound)
        names = sorted(r.item for r in frequent.select("item").limit(TABLE_ITEMS + 1).collect())
        if len(names) <= TABLE_ITEMS:
            cells = _pair_table(sets.select(items.alias("items")), names)
        else:
            if bound is not None:
                items = F.array_intersect(items, frequent.agg(F.collect_list("item")).scalar())
            cells = both_ways(sorted_pairs(sets.select(F.sort_array(items).alias("items")), "string"))
        counted.append(cells.select(F.lit(level).alias("level"), "lhs", "rhs", "pair_count"))
    return reduce(DataFrame.unionByName, counted)


def both_ways(cells: DataFrame) -> DataFrame:
    """Add to each pair of different items the same pair turned round."""
    turned = cells.filter("lhs != rhs").select(F.col("rhs").alias("lhs"), F.col("lhs").alias("rhs"), "pair_count")
    return cells.unionByName(turned)


def item_pair_counts(sets: DataFrame) -> DataFrame:
    """Ordered pairs of distinct items seen together, at both levels: ``(level, lhs, rhs, pair_count)``."""
    return cooccurrence(sets, {CLASS: None, SUBCLASS: None}).filter(F.col("lhs") != F.col("rhs"))


def min_count(min_support: float, n_baskets: Column) -> Column:
    """Inclusive support bound ``ceil(min_support * N)`` in double precision."""
    return F.ceil(F.lit(float(min_support)).cast("double") * n_baskets.cast("double"))


def pair_rules(sets: DataFrame, level: str, n_baskets: Column, min_support: float, min_confidence: float) -> DataFrame:
    """Single-antecedent rules ``lhs => rhs`` at one level.

    A rule holds when ``pair_count >= ceil(min_support * N)`` and
    ``pair_count / lhs_count >= min_confidence``; both bounds are inclusive.
    """
    cells = cooccurrence(sets, {level: min_count(min_support, n_baskets)})
    return rules_from_cells(cells, level, n_baskets, min_support, min_confidence)


def rules_from_cells(cells: DataFrame, level: str, n_baskets: Column, min_support: float, min_confidence: float) -> DataFrame:
    """Pair rules of one level from co-occurrence cells whose diagonal holds the item counts."""
    bound = min_count(min_support, n_baskets)
    at_level = cells.filter(F.col("level") == F.lit(level))
    singles = at_level.filter(F.col("lhs") == F.col("rhs")).select(F.col("lhs").alias("item"), F.col("pair_count").alias("count"))
    pairs = at_level.filter(F.col("lhs") != F.col("rhs"))
    lhs_counts = singles.select(F.col("item").alias("lhs"), F.col("count").alias("lhs_count"))
    rhs_counts = singles.select(F.col("item").alias("rhs"), F.col("count").alias("rhs_count"))
    n = n_baskets.cast("double")
    confidence = F.col("pair_count") / F.col("lhs_count")
    return (
        pairs.join(lhs_counts, "lhs")
        .join(rhs_counts, "rhs")
        .filter((F.col("pair_count") >= bound) & (confidence >= F.lit(float(min_confidence))))
        .select(
            "lhs",
            "rhs",
            "pair_count",
            "lhs_count",
            F.try_divide(F.col("pair_count"), n).alias("support"),
            confidence.alias("confidence"),
            F.try_divide(confidence, F.try_divide(F.col("rhs_count"), n)).alias("lift"),
        )
    )


def empty_rules(spark) -> DataFrame:
    return spark.createDataFrame(
        [], "lhs string, rhs string, pair_count bigint, lhs_count bigint, support double, confidence double, lift double"
    )


def rule_adjacency(rules: DataFrame) -> DataFrame:
    """Consequents grouped by antecedent: ``(level, lhs, rhs array)``, distinct and sorted."""
    return rules.groupBy("level", "lhs").agg(F.array_sort(F.collect_set("rhs")).alias("rhs"))


def _larger(frequent: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Sets with one item more than the sorted ``frequent`` ones, all of whose smaller sets are among these."""
    known, found = set(frequent), []
    for start, group in groupby(frequent, key=lambda s: s[:-1]):
        last = [s[-1] for s in group]
        grown = ((*start, a, b) for i, a in enumerate(last) for b in last[i + 1 :])
        found += [s for s in grown if all(s[:i] + s[i + 1 :] in known for i in range(len(s) - 2))]
    return found


def _baskets_holding(baskets: DataFrame, items: list, candidates: list[tuple[int, ...]]) -> dict[int, int]:
    """How many baskets hold all items of each candidate, by its number; candidates are places in ``items``."""
    names, wanted = pa.array(items), np.array(candidates)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), dtype=np.int64)
        for batch in batches:
            lists = batch.column("items")
            code = pc.fill_null(pc.index_in(lists.flatten(), value_set=names), len(names)).to_numpy()
            held = np.zeros((len(names) + 1, -(-batch.num_rows // 64) * 64), dtype=bool)
            held[code, np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())] = True
            bits = np.packbits(held, axis=1).view(np.uint64)  # one bit for each basket
            for at in range(0, len(wanted), 4096):
                part = wanted[at : at + 4096]
                common = reduce(np.bitwise_and, (bits[column] for column in part.T))
                total[at : at + 4096] += np.bitwise_count(common).sum(axis=1, dtype=np.int64)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["candidate", "freq"])

    counts = baskets.select("items").mapInArrow(count, "candidate long, freq long")
    return {r.candidate: r.freq for r in counts.groupBy("candidate").agg(F.sum("freq").alias("freq")).collect()}


def _itemsets(baskets: DataFrame, min_support: float) -> DataFrame:
    """Every set of items that ``ceil(min_support * N)`` of the N baskets hold: ``(itemset, freq)``.

    ``baskets`` has the distinct ``items`` of each. Sets grow by one item at a
    time from those found frequent, and each size takes one pass over the
    baskets, so the work grows with the baskets and long ones cost no more than
    their items. The driver keeps the frequent sets, whose number depends on the
    support and not on how many baskets there are.
    """
    bound = max(ceil(min_support * baskets.count()), 1)
    singles = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("freq"))
    found = {r.item: r.freq for r in singles.filter(F.col("freq") >= bound).collect()}
    items = sorted(found)
    rows = [([item], found[item]) for item in items]
    candidates = _larger([(i,) for i in range(len(items))])
    while candidates:
        held = _baskets_holding(baskets, items, candidates)
        frequent = [(s, held[i]) for i, s in enumerate(candidates) if held.get(i, 0) >= bound]
        rows += [([items[i] for i in s], n) for s, n in frequent]
        candidates = _larger([s for s, _ in frequent])
    return baskets.sparkSession.createDataFrame(rows, "itemset array<string>, freq long")


def frequent_itemsets(sets: DataFrame, min_support: float = 0.01, levels=(CLASS, SUBCLASS)) -> DataFrame:
    """Every itemset of any size reaching ``ceil(min_support * N)`` baskets, at each level (this starts Spark jobs)."""
    found = [_itemsets(sets.select(F.col(LEVEL_SETS[level]).alias("items")), min_support).withColumn("level", F.lit(level)) for level in levels]
    return reduce(DataFrame.unionByName, found).select("level", "itemset", F.size("itemset").alias("size"), "freq")


def closed_itemsets(item_sets: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Frequent sets of two or more items that no larger one makes redundant: ``(level, itemset, size, freq, maximal)``.

    ``item_sets`` has ``level`` and ``items``, the distinct items of a basket at
    that level. A set is closed if every larger set is held by fewer baskets,
    and ``maximal`` if no larger set is frequent. Adding items never raises the
    count, so only sets with one item more need a look: each frequent set is
    joined to itself without one item.
    """
    levels = [r.level for r in item_sets.select("level").distinct().orderBy("level").collect()]
    found = []
    for level in levels:
        found.append(_itemsets(item_sets.filter(F.col("level") == level), min_support).select(F.lit(level).alias("level"), "itemset", "freq"))
    if not found:
        return item_sets.select("level", F.col("items").alias("itemset"), F.lit(0).alias("size"), F.lit(0).cast("long").alias("freq"), F.lit(True).alias("maximal"))
    frequent = stage_table(reduce(DataFrame.unionByName, found).filter(F.size("itemset") > 1))
    without = F.explode(F.transform("itemset", lambda item: F.array_remove(F.col("itemset"), item))).alias("itemset")
    larger = frequent.filter(F.size("itemset") > 2).select("level", without, F.col("freq").alias("larger"))
    most = larger.groupBy("level", "itemset").agg(F.max("larger").alias("larger"))
    joined = frequent.join(most, ["level", "itemset"], "left").filter(F.col("larger").isNull() | (F.col("larger") < F.col("freq")))
    return joined.select("level", "itemset", F.size("itemset").alias("size"), "freq", F.col("larger").isNull().alias("maximal"))


def _followers(firsts: DataFrame, items: list[str], candidates: list[tuple[int, ...]]) -> dict[int, int]:
    """How many customers follow each candidate, by its number; candidates are places in ``items``.

    ``firsts`` has the ``entries`` of each customer, subclasses and the moments
    of their first purchase. Every subclass has one such moment, so a sequence is
    followed if each of its steps from one subclass to the next is.
    """
    wanted = np.array(candidates)
    steps, step = np.unique(np.stack([wanted[:, :-1], wanted[:, 1:]], axis=-1).reshape(-1, 2), axis=0, return_inverse=True)
    step = step.reshape(len(wanted), -1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, total, never = pa.array(items, pa.string()), np.zeros(len(step), dtype=np.int64), np.iinfo(np.int64).max
        for batch in batches:
            lists = batch.column("entries")
            subclass, moment = lists.flatten().flatten()
            code = pc.fill_null(pc.index_in(subclass, value_set=names), len(names)).to_numpy()
            at = np.full((len(names) + 1, -(-batch.num_rows // 64) * 64), never)
            at[code, np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())] = moment.to_numpy()
            bought = at != never
            taken = [np.packbits((at[a] < at[b]) & bought[b]) for a, b in steps]
            bits = np.stack(taken).view(np.uint64)  # one bit for each customer
            for start in range(0, len(step), 4096):
                common = reduce(np.bitwise_and, (bits[column] for column in step[start : start + 4096].T))
                total[start : start + 4096] += np.bitwise_count(common).sum(axis=1, dtype=np.int64)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["candidate", "customers"])

    counts = firsts.select("entries").mapInArrow(count, "candidate long, customers long")
    return {r.candidate: r.customers for r in counts.groupBy("candidate").agg(F.sum("customers").alias("customers")).collect()}


def _longer(frequent: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Sequences with one entry more than the ``frequent`` ones, all of whose shorter sequences are among these."""
    known, after = set(frequent), defaultdict(list)
    for s in frequent:
        after[s[:-1]].append(s[-1])
    grown = ((*s, b) for s in frequent for b in after[s[1:]] if b not in s)
    return [s for s in grown if all(s[:i] + s[i + 1 :] in known for i in range(len(s)))]


def purchase_sequences(purchases: DataFrame, min_support: float = 0.1) -> DataFrame:
    """In which order customers take up new subclasses: ``(sequence, customers, support, confidence)``.

    ``purchases`` has ``customer_id``, ``subclass`` and ``event_ts``. Only a
    customer's first purchase of a subclass counts, so nobody has more entries
    than there are subclasses, however much they bought. A customer follows a
    sequence of two or more subclasses if these first purchases come one after
    the other; those at the same moment have no order. ``confidence`` relates
    the followers to those of the sequence without its last subclass. Sequences
    grow by one subclass at a time from those found frequent, and each length
    takes one pass over the customers. The driver keeps the frequent ones, whose
    number depends on the support and not on how many customers there are.
    """
    first = purchases.groupBy("customer_id", "subclass").agg(F.unix_micros(F.min("event_ts")).alias("at"))
    firsts = stage_table(first.groupBy("customer_id").agg(F.collect_list(F.struct("subclass", "at")).alias("entries")))
    total = firsts.count()
    bound = max(ceil(min_support * total), 1)
    singles = firsts.select(F.explode("entries.subclass").alias("item")).groupBy("item").agg(F.count("*").alias("customers"))
    buyers = {r.item: r.customers for r in singles.filter(F.col("customers") >= bound).collect()}
    items, rows = sorted(buyers), []
    before = {(i,): buyers[item] for i, item in enumerate(items)}
    while candidates := _longer(list(before)):
        held = _followers(firsts, items, candidates)
        found = {s: held[i] for i, s in enumerate(candidates) if held.get(i, 0) >= bound}
        rows += [([items[i] for i in s], n, n / total, n / before[s[:-1]]) for s, n in found.items()]
        before = found
    return purchases.sparkSession.createDataFrame(rows, "sequence array<string>, customers long, support double, confidence double")


def association_rules(sets: DataFrame, min_support: float = 0.01, min_confidence: float = 0.4, levels=(CLASS, SUBCLASS)) -> DataFrame:
    """Rules ``antecedent => [consequent]`` with any number of antecedents, from the frequent itemsets."""
    frequent = stage_table(frequent_itemsets(sets, min_support, levels))
    n = F.lit(float(sets.count()))
    split = frequent.filter("size > 1").select("level", "itemset", F.col("freq").alias("both"), F.explode("itemset").alias("item"))
    split = split.select("level", "both", F.array_remove("itemset", F.col("item")).alias("antecedent"), F.array("item").alias("consequent"))
    sides = [frequent.select("level", F.col("itemset").alias(side), F.col("freq").alias(f"{side}_freq")) for side in ("antecedent", "consequent")]
    joined = split.join(sides[0], ["level", "antecedent"]).join(sides[1], ["level", "consequent"])
    confidence = F.col("both") / F.col("antecedent_freq")
    return joined.filter(confidence >= min_confidence).select(
        "level",
        "antecedent",
        "consequent",
        confidence.alias("confidence"),
        (confidence / (F.col("consequent_freq") / n)).alias("lift"),
        (F.col("both") / n).alias("support"),
    )


def basket_rule_predictions(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Subclasses each basket's contents imply through ``rules`` but that it lacks.

    ``rules`` are subclass-level ``(antecedent, consequent)`` rows. A rule is
    joined to a basket through the rule's first antecedent (an equi-join on
    one item), and only then is the full antecedent tested for containment,
    so no basket is compared with every rule. The rules are stored first: only
    then does the planner see that they are the small side, and not the baskets.
    """
    keyed = stage_table(rules.select(F.get("antecedent", 0).alias("item"), "antecedent", F.get("consequent", 0).alias("consequent")))
    applies = (F.size(F.array_except("antecedent", "subclasses")) == 0) & ~F.array_contains("subclasses", F.col("consequent"))
    items = sets.select("basket_id", "subclasses", F.explode("subclasses").alias("item"))
    implied = items.join(keyed, "item", "left").select("basket_id", F.when(applies, F.col("consequent")).alias("implied"))
    return implied.groupBy("basket_id").agg(F.array_sort(F.collect_set("implied")).alias("prediction"))


def frequent_pair_counts(sets: DataFrame, n_baskets: Column, min_support: float = 0.01, epsilon: float = 0.001) -> DataFrame:
    """Co-occurrence counts of every frequent subclass pair, in memory bounded by the frequent items.

    Items below ``ceil((min_support - epsilon) * N)`` are dropped before
    pairing, so a task counts at most ``K^2`` pairs for the ``K`` items that
    can still be part of a reported pair -- a bound set by the support
    threshold and the basket width, not by the number of baskets.
    Counts are exact, which lies within the allowed over-count of
    ``epsilon * N``; every pair reaching ``ceil(min_support * N)`` is reported.
    """
    floor = min_count(max(min_support - epsilon, 0.0), n_baskets)
    cells = cooccurrence(sets, {SUBCLASS: floor})
    return cells.filter((F.col("lhs") != F.col("rhs")) & (F.col("pair_count") >= min_count(min_support, n_baskets))).select(
        "lhs", "rhs", "pair_count"
    )


def sample_baskets(sets: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """A deterministic Bernoulli sample of baskets: each basket is kept when its hash falls below ``fraction``."""
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("basket_id")), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return sets.filter(draw < F.lit(float(fraction)))


def companions(categorized: DataFrame, most: int = 10) -> DataFrame:
    """Per product, the ``most`` others with the highest cosine similarity over baskets: ``(product, rank, companion, pair_count, similarity)``.

    Pairs that share a single basket are left out as chance. Ties go to the
    companion's name. Pairs are counted by the products' numbers, which are much
    shorter than their names, and each in one order only.
    """
    alone = categorized.groupBy("product").agg(F.count("*").alias("baskets"))
    products = stage_table(alone.withColumn("number", F.monotonically_increasing_id()))
    numbered = categorized.select("basket_id", "product").join(products.select("product", "number"), "product")
    baskets = numbered.groupBy("basket_id").agg(F.array_sort(F.collect_set("number")).alias("items"))
    joined = both_ways(stage_table(sorted_pairs(baskets, "long").filter("lhs != rhs and pair_count > 1")))
    for number, side in (("lhs", "product"), ("rhs", "companion")):
        named = products.select(F.col("number").alias(number), F.col("product").alias(side), F.col("baskets").alias(f"{side}_baskets"))
        joined = joined.join(named, number)
    scored = joined.withColumn("similarity", F.col("pair_count") / F.sqrt(F.col("product_baskets") * F.col("companion_baskets")))
    order = Window.partitionBy("product").orderBy(F.round("similarity", 9).desc(), "companion")
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return ranked.select("product", "rank", "companion", "pair_count", "similarity")
