"""Cosine scoring, purchase exclusion, ranking and diversified selection.

``score(u, p) = sum_d x(u,d) w(p,d) / (|x_u| |w_p|)``, each norm over the full
vector. Because ``w`` depends only on the product's subclass, dot products
are computed per ``(customer, subclass)`` by joining the sparse customer
vectors with the sparse subclass weights on the dimension -- work grows with
the non-zero cells, not with customers times products.

Two ways lead to ranked lists:

* The report path (:func:`subclass_scores`, :func:`cosine_scores`,
  :func:`exclude_purchased`, :func:`rank_products`, :func:`diversify`)
  materializes every customer against every subclass or product, because
  those reports are defined as the full grid.
* The production path (:func:`candidate_products`) never builds the grid. A
  customer's list can only take, per subclass, its first unpurchased products
  (ties inside a subclass fall to the product key), and at most
  ``class_cap`` products of a class; so the candidates are the winners of
  the few subclasses that the caps let pass (:func:`leading_subclasses`).
  Applying the caps to these candidates selects the same rows as walking the
  full ranking.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.ordering import rounded_score, score_order

SCORED = ["customer_id", "product", "subclass", "class", "score"]


def subclass_norms(weights: DataFrame) -> DataFrame:
    return weights.groupBy("subclass").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("w_norm"))


#: Products of two entries that a task holds at once.
TERMS_AT_ONCE = 1 << 22


def _multiplier(weights: pa.Table, subclasses: pa.Array) -> Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]]:
    """Multiply rows ``(customer_id, entries)`` with ``weights``, sorted by dimension; entries start with a subclass and its value.

    Gives, for some customers at a time, their ids, the customer of each entry,
    the entries' columns, the products, and the customers' norms. The products
    come as ``terms`` to be added up by ``cells``, the customer's place times
    the number of subclasses plus the subclass's place.
    """
    dimensions = weights.column("dimension").combine_chunks().dictionary_encode()
    target = pa.compute.index_in(weights.column("subclass").combine_chunks(), value_set=subclasses).to_numpy()
    weight, width = weights.column("weight").to_numpy(), max(len(subclasses), 1)
    related = np.bincount(dimensions.indices.to_numpy(), minlength=len(dimensions.dictionary))
    first = np.cumsum(related) - related
    each = max(TERMS_AT_ONCE // (width + int(related.sum())), 1)  # customers at a time

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in (whole.slice(start, each) for whole in batches for start in range(0, len(whole), each)):
            ids, lists = batch.column("customer_id"), batch.column("entries")
            rows = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
            fields = lists.flatten().flatten()
            norms = np.sqrt(np.bincount(rows, fields[1].fill_null(0.0).to_numpy() ** 2, minlength=len(ids)))
            place = pa.compute.index_in(fields[0], value_set=dimensions.dictionary)
            known = pa.compute.and_(place.is_valid(), fields[1].is_valid())
            own, value = rows[known.to_numpy(zero_copy_only=False)], fields[1].filter(known).to_numpy()
            place = place.filter(known).to_numpy()
            reach = related[place]
            term = np.repeat(first[place] - (np.cumsum(reach) - reach), reach) + np.arange(reach.sum())
            cells = np.repeat(own * width, reach) + target[term]
            yield ids, rows, fields, cells, np.repeat(value, reach) * weight[term], norms

    return multiply


def _weight_table(weights: DataFrame) -> pa.Table:
    """The weights, one row for each related pair of subclasses, as they go to every task."""
    return weights.select("dimension", "subclass", "weight").orderBy("dimension", "subclass").toArrow()


def dot_products(vectors: DataFrame, weights: DataFrame) -> DataFrame:
    """``(customer_id, subclass, dot, x_norm)`` for every pair sharing at least one dimension.

    A customer's vector is brought together once and multiplied in one go.
    """
    table = _weight_table(weights)
    subclasses = table.column("subclass").combine_chunks().unique()
    multiply, width = _multiplier(table, subclasses), max(len(subclasses), 1)

    def dots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, _, cells, terms, norms in multiply(batches):
            shared = np.flatnonzero(np.bincount(cells))
            at, subclass = np.divmod(shared, width)
            columns = [ids.take(pa.array(at)), subclasses.take(pa.array(subclass)), pa.array(np.bincount(cells, terms)[shared]), pa.array(norms[at])]
            yield pa.RecordBatch.from_arrays(columns, ["customer_id", "subclass", "dot", "x_norm"])

    entries = F.collect_list(F.struct("subclass", "value")).alias("entries")
    kind = vectors.schema["customer_id"].dataType.simpleString()
    return vectors.groupBy("customer_id").agg(entries).mapInArrow(dots, f"customer_id {kind}, subclass string, dot double, x_norm double")


def positive_scores(vectors: DataFrame, weights: DataFrame, dimension: DataFrame) -> DataFrame:
    """``(customer_id, subclass, class, score)`` for the pairs with a positive dot product."""
    dots = dot_products(vectors, weights).filter(F.col("dot") > 0)
    return (
        dots.join(subclass_norms(weights), "subclass")
        .join(dimension.select("subclass", "class"), "subclass")
        .select("customer_id", "subclass", "class", (F.col("dot") / (F.col("x_norm") * F.col("w_norm"))).alias("score"))
    )


def subclass_scores(
    vectors: DataFrame, weights: DataFrame, dimension: DataFrame, purchases: DataFrame | None = None, tasks: int | None = None
) -> DataFrame:
    """Cosine score of every customer against every taxonomy subclass.

    0 when they share no dimension; null when the subclass's weights are all
    zero; never NaN. The report is defined as this grid; each customer's row of
    it is made where their vector lies. With ``purchases``, which have
    ``customer_id``, ``subclass`` and ``product``, a column ``bought`` lists the
    customer's products of the subclass. ``tasks`` tells over how many tasks the
    customers are dealt, since the grid is much larger than the vectors.
    """
    listing = dimension.select("subclass", "class").join(subclass_norms(weights), "subclass", "left").orderBy("subclass").toArrow()
    subclasses, classes, norm = (listing.column(c).combine_chunks() for c in ("subclass", "class", "w_norm"))
    width, norm = len(subclasses), norm.fill_null(0.0).to_numpy()
    multiply, noting = _multiplier(_weight_table(weights), subclasses), purchases is not None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, rows, fields, cells, terms, norms in multiply(batches):
            at, subclass = np.divmod(np.arange(len(ids) * width), width)
            dots, both = np.bincount(cells, terms, minlength=len(at)), norms[at] * norm[subclass]
            found = np.divide(dots, both, where=both > 0, out=np.zeros(len(at)))
            columns = [ids.take(pa.array(at)), subclasses.take(pa.array(subclass)), classes.take(pa.array(subclass))]
            columns.append(pa.array(found, mask=norm[subclass] == 0))
            if noting:
                noted = fields[2].is_valid()
                place = pa.compute.index_in(fields[0].filter(noted), value_set=subclasses).to_numpy()
                cell = rows[noted.to_numpy(zero_copy_only=False)] * width + place
                ends = np.concatenate([[0], np.cumsum(np.bincount(cell, minlength=len(at)))])
                products = fields[2].filter(noted).take(pa.array(np.argsort(cell, kind="stable")))
                columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), products))
            yield pa.RecordBatch.from_arrays(columns, ["customer_id", "subclass", "class", "score", "bought"][: len(columns)])

    fields, entries = ["subclass", "value"], vectors.select("customer_id", "subclass", "value")
    kind = f"customer_id {vectors.schema['customer_id'].dataType.simpleString()}, subclass string, class string, score double"
    if noting:
        fields, kind = [*fields, "product"], f"{kind}, bought array<string>"
        entries = entries.unionByName(purchases.select("customer_id", "subclass", "product"), allowMissingColumns=True)
    if tasks:
        entries = entries.repartition(tasks, "customer_id")
    return entries.groupBy("customer_id").agg(F.collect_list(F.struct(*fields)).alias("entries")).mapInArrow(score, kind)


def cosine_scores(subclass_score: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Every customer against every taxonomy product: the subclass score joined to its products.

    Columns besides the score are carried along. The products go to every task,
    however large the catalogue, so that each customer's rows stay in theirs.
    """
    further = [c for c in subclass_score.columns if c not in SCORED]
    return subclass_score.select("customer_id", "subclass", "score", *further).join(
        F.broadcast(taxonomy.select("product", "subclass", "class")), "subclass"
    ).select(*SCORED, *further)


def exclude_purchased(scores: DataFrame) -> DataFrame:
    """Scored rows whose product is not among those the customer ``bought`` (see :func:`subclass_scores`)."""
    return scores.filter(F.col("bought").isNull() | ~F.array_contains("bought", F.col("product"))).select(*SCORED)


def rank_products(candidates: DataFrame) -> DataFrame:
    """1-based rank per customer: rounded score descending, nulls last, then product ascending."""
    order = Window.partitionBy("customer_id").orderBy(*score_order())
    return candidates.select(
        "customer_id", F.row_number().over(order).cast("long").alias("rank"), "product", "subclass", "class", "score"
    )


def diversify(
    candidates: DataFrame,
    subclass_cap: int = 1,
    class_cap: int = 2,
    limit: int | None = None,
    subclass_capped: bool = False,
) -> DataFrame:
    """Accept candidates in rank order with at most ``subclass_cap`` per subclass and ``class_cap`` per class.

    Rejected candidates use no quota. Subclasses nest in classes, so the walk
    equals three windows, each computed after the previous filter: the
    subclass cap, the class cap over the survivors, then the position among
    the accepted (``accepted_rank``), optionally cut at ``limit``. With
    ``subclass_capped`` the candidates already hold at most ``subclass_cap``
    products per subclass and the first window is skipped.
    """
    order = score_order()
    by_subclass = Window.partitionBy("customer_id", "subclass").orderBy(*order)
    by_class = Window.partitionBy("customer_id", "class").orderBy(*order)
    by_customer = Window.partitionBy("customer_id").orderBy(*order)
    kept = candidates
    if not subclass_capped:
        kept = kept.withColumn("_in_subclass", F.row_number().over(by_subclass)).filter(F.col("_in_subclass") <= subclass_cap)
    kept = kept.withColumn("_in_class", F.row_number().over(by_class)).filter(F.col("_in_class") <= class_cap)
    kept = kept.withColumn("accepted_rank", F.row_number().over(by_customer).cast("int"))
    if limit is not None:
        kept = kept.filter(F.col("accepted_rank") <= limit)
    return kept.drop("_in_subclass", "_in_class", "_class_rank")


def product_slots(taxonomy: DataFrame) -> DataFrame:
    """Products numbered inside their subclass by key: ``(product, subclass, class, pos)``, ``pos`` from 1."""
    order = Window.partitionBy("subclass").orderBy("product")
    return taxonomy.select("product", "subclass", "class", F.row_number().over(order).alias("pos"))


def purchase_prefix(history: DataFrame, slots: DataFrame) -> DataFrame:
    """``(customer_id, subclass, prefix)``: how many of a subclass's first products the customer bought without a gap.

    With the customer's purchased positions ``p_1 < p_2 < ...`` numbered
    ``k = 1, 2, ...``, the purchases with ``p_k = k`` are exactly the leading
    run ``1..j``, so the first unbought product sits at position ``j + 1``.
    Subclasses whose first product was not bought have no row.
    """
    bought = history.select("customer_id", "product").join(slots.select("product", "subclass", "pos"), "product")
    k = F.row_number().over(Window.partitionBy("customer_id", "subclass").orderBy("pos"))
    leading = bought.withColumn("_k", k).filter(F.col("pos") == F.col("_k"))
    return leading.groupBy("customer_id", "subclass").agg(F.count("*").cast("int").alias("prefix"))


def filler_subclasses(dimension: DataFrame, weights: DataFrame, slots: DataFrame) -> DataFrame:
    """Subclasses ordered as they fill a list once positive scores run out.

    A subclass with some non-zero weight scores 0 for a customer it shares no
    dimension with (tier 0); one with no weight scores null (tier 1) and ranks
    after every score. Inside a tier, ties fall to the product key, so a
    subclass's turn comes with its first product. ``cpos`` is the position
    inside its class in that order.
    """
    first = slots.filter(F.col("pos") == 1).select("subclass", F.col("product").alias("first_product"))
    tiered = (
        dimension.select("subclass", "class")
        .join(subclass_norms(weights), "subclass", "left")
        .join(first, "subclass")
        .select("subclass", "class", F.when(F.col("w_norm") > 0, 0).otherwise(1).alias("tier"), "first_product")
    )
    order = Window.partitionBy("class").orderBy("tier", "first_product")
    return tiered.select("subclass", "class", "tier", F.row_number().over(order).alias("cpos"))


#: Scores further apart than this differ after rounding, too.
CLOSE = 1e-8


def leading_subclasses(
    vectors: DataFrame, prefixes: DataFrame, weights: DataFrame, fillers: DataFrame, slots: DataFrame, class_cap: int, list_size: int
) -> DataFrame:
    """The subclasses that can enter each customer's list: ``(customer_id, subclass, class, score, prefix)``.

    All subclasses are scored where the customer's vector lies, and those
    without a chance go before anything is moved: bought-out ones, those with
    ``class_cap`` others of their class ahead, and those with ``list_size``
    others ahead that the caps let pass. Subclasses with nearly equal scores
    stay, so the exact order is left to the ranking. Those that share no
    dimension with the customer follow in the order of ``fillers``.
    """
    sizes = slots.groupBy("subclass").agg(F.count("*").alias("size"))
    listing = fillers.join(subclass_norms(weights), "subclass", "left").join(sizes, "subclass").orderBy("class", "cpos").toArrow()
    subclasses, classes = (listing.column(c).combine_chunks() for c in ("subclass", "class"))
    width, size = len(subclasses), listing.column("size").to_numpy()
    norm = listing.column("w_norm").combine_chunks().fill_null(0.0).to_numpy()
    unshared = np.where(listing.column("tier").to_numpy() == 0, 0.0, -1.0)  # -1 stands for no score
    ends = np.cumsum([n.as_py() for n in classes.value_counts().field("counts")], dtype=int)
    multiply = _multiplier(_weight_table(weights), subclasses)

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, rows, fields, cells, terms, norms in multiply(batches):
            shape = len(ids), width
            dots = np.bincount(cells, terms, minlength=len(ids) * width).reshape(shape)
            shared = dots > 0
            score = np.where(shared, np.divide(dots, norms[:, None] * norm, where=shared, out=np.zeros(shape)), unshared)
            noted = fields[2].is_valid()
            prefix = np.zeros(shape, np.int32)
            place = pa.compute.index_in(fields[0].filter(noted), value_set=subclasses).to_numpy()
            prefix[rows[noted.to_numpy(zero_copy_only=False)], place] = fields[2].filter(noted).to_numpy()
            score[prefix >= size] = -np.inf
            keep, ahead = np.isfinite(score), []
            for start, end in zip([0, *ends], ends, strict=False):
                own = slice(start, end)
                best = -np.sort(-score[:, own], axis=1)[:, :class_cap]
                turn = np.cumsum(~shared[:, own] & keep[:, own], axis=1)
                keep[:, own] &= (score[:, own] >= best[:, -1:] - CLOSE) & (shared[:, own] | (turn <= class_cap))
                ahead.append(best)
            accepted = -np.sort(-np.concatenate(ahead, axis=1), axis=1)[:, :list_size]
            at, subclass = np.nonzero(keep & (score >= accepted[:, -1:] - CLOSE))
            found = score[at, subclass]
            columns = [ids.take(pa.array(at)), subclasses.take(pa.array(subclass)), classes.take(pa.array(subclass))]
            columns += [pa.array(found, mask=found < 0), pa.array(prefix[at, subclass])]
            yield pa.RecordBatch.from_arrays(columns, ["customer_id", "subclass", "class", "score", "prefix"])

    values = vectors.select("customer_id", "subclass", "value", F.lit(None).cast("int").alias("prefix"))
    both = values.unionByName(prefixes.withColumn("value", F.lit(None).cast("double")))
    entries = F.collect_list(F.struct("subclass", "value", "prefix")).alias("entries")
    kind = vectors.schema["customer_id"].dataType.simpleString()
    return both.groupBy("customer_id").agg(entries).mapInArrow(
        lead, f"customer_id {kind}, subclass string, class string, score double, prefix int"
    )


def candidate_products(leading: DataFrame, slots: DataFrame, history: DataFrame, subclass_cap: int) -> DataFrame:
    """The first ``subclass_cap`` unbought products of each of the ``leading`` subclasses, with their score.

    ``slots`` are the numbered products (:func:`product_slots`). For a cap of 1
    the position follows from the purchase prefix. For larger caps, if the
    customer bought ``m`` products of the subclass, its winners lie in the first
    ``m + cap`` positions; only those are generated and the purchased ones
    removed by an anti join. Each customer's rows end up in one task.
    """
    if subclass_cap == 1:
        first = leading.withColumn("pos", F.col("prefix") + 1)
    else:
        bought = history.select("customer_id", "product").join(slots.select("product", "subclass", "pos"), "product")
        counts = bought.groupBy("customer_id", "subclass").agg(F.count("*").alias("bought"))
        reach = (F.coalesce("bought", F.lit(0)) + subclass_cap).cast("int")
        positions = leading.join(counts, ["customer_id", "subclass"], "left").select(
            "customer_id", "subclass", "class", "score", F.explode(F.sequence(F.lit(1), reach)).alias("pos")
        )
        free = positions.join(bought.select("customer_id", "subclass", "pos"), ["customer_id", "subclass", "pos"], "left_anti")
        order = Window.partitionBy("customer_id", "subclass").orderBy("pos")
        first = free.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= subclass_cap)
    return first.join(slots.select("subclass", "pos", "product"), ["subclass", "pos"]).select(*SCORED).repartition("customer_id")


def explain_recommendations(recommended: DataFrame, vectors: DataFrame, weights: DataFrame) -> DataFrame:
    """The dimension contributing most to each recommendation's score and its share of the dot product.

    The weights, one row for each related pair of subclasses, go to every task, so the terms stay with their customer.
    """
    terms = (
        recommended.select("customer_id", "rank", "product", "subclass")
        .join(vectors.select("customer_id", F.col("subclass").alias("dimension"), "value"), "customer_id")
        .join(F.broadcast(weights), ["subclass", "dimension"])
        .select("customer_id", "rank", "dimension", (F.col("value") * F.col("weight")).alias("term"))
        .filter(F.col("term") != 0)
    )
    best = terms.groupBy("customer_id", "rank").agg(
        F.min_by("dimension", F.struct(-F.round("term", 9), F.col("dimension"))).alias("top_dimension"),
        F.min_by("term", F.struct(-F.round("term", 9), F.col("dimension"))).alias("_top"),
        F.sum("term").alias("_dot"),
    )
    return (
        recommended.select("customer_id", "rank", "product")
        .join(best, ["customer_id", "rank"], "left")
        .select(
            "customer_id",
            "rank",
            "product",
            "top_dimension",
            F.when(F.col("_dot") != 0, F.col("_top") / F.col("_dot")).alias("contribution"),
        )
    )


def popular_products(
    customers: DataFrame, categorized: DataFrame, subclass_cap: int = 1, class_cap: int = 2, list_size: int = 10
) -> DataFrame:
    """One list for all of ``customers``: products by number of buyers, with the caps of :func:`diversify`."""
    buyers = categorized.groupBy("product", "subclass", "class").agg(F.count_distinct("customer_id").alias("customers"))
    candidates = buyers.select(F.lit(0).alias("customer_id"), "*", F.col("customers").cast("double").alias("score"))
    picked = diversify(candidates, subclass_cap, class_cap, list_size)
    entry = F.struct(F.col("accepted_rank").alias("rank"), "product", "subclass", "class", "customers")
    best = picked.agg(F.sort_array(F.collect_list(entry)).alias("list"))  # list_size entries at most
    return customers.select("customer_id", F.explode(best.scalar()).alias("e")).select("customer_id", "e.*")
