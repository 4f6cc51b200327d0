"""Customer-interest and product-affinity vectors in long (sparse) form.

The dimensions are the purchased subclasses. A customer's vector holds, per
dimension, their share of purchases there divided by the population's mean
share (non-buyers counting as zero), so 1 means "as interested as the average
customer". A product's vector weights each dimension from the taxonomy and the
mined rules. Products of one subclass have the same vector, so weights are
computed once per ``(subclass, dimension)`` and joined to products by
subclass only where a product-level table is asked for.

Vectors are rows ``(key, dimension, value)`` with zeros omitted; dense arrays
are produced only for export.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def subclass_vocabulary(categorized: DataFrame) -> DataFrame:
    """Purchased subclasses with their frequency and a 0-based position, most frequent first."""
    return place_by_frequency(categorized.groupBy("subclass").agg(F.count("*").alias("frequency")))


def place_by_frequency(counts: DataFrame) -> DataFrame:
    """Number the subclasses of ``(subclass, frequency)``, most frequent first.

    The position is a window over the aggregated vocabulary, one row per
    subclass, so the single-partition sort is bounded by the taxonomy size.
    """
    order = Window.orderBy(F.col("frequency").desc(), F.col("subclass").asc())
    return counts.select("subclass", "frequency", (F.row_number().over(order) - 1).cast("int").alias("position"))


def customer_subclass_counts(categorized: DataFrame) -> DataFrame:
    """Distinct ``(basket, product)`` purchases per ``(customer_id, subclass)``.

    Partial aggregation runs before the shuffle, so a customer with a large
    share of all baskets sends at most one row per subclass from each task.
    """
    return categorized.groupBy("customer_id", "subclass").agg(F.count("*").alias("n"))


def customer_shares(counts: DataFrame) -> DataFrame:
    """L1-normalized profile: ``share = n / sum(n)`` over each customer's subclasses."""
    total = F.sum("n").over(Window.partitionBy("customer_id"))
    return counts.select("customer_id", "subclass", (F.col("n") / total).alias("share"))


def mean_subclass_share(shares: DataFrame, n_customers: Column) -> DataFrame:
    """Mean share of each subclass over all ``U`` customers, non-buyers counting as zero."""
    return shares.groupBy("subclass").agg(F.sum("share").alias("total")).select(
        "subclass", F.try_divide(F.col("total"), n_customers.cast("double")).alias("mean_share")
    )


def customer_vectors(shares: DataFrame, means: DataFrame) -> DataFrame:
    """Interest relative to the population: ``value = share / mean_share``; zeros omitted."""
    return shares.join(F.broadcast(means), "subclass").select(
        "customer_id", "subclass", (F.col("share") / F.col("mean_share")).alias("value")
    )


def attach_rules(dimension: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Every taxonomy subclass with the subclasses its rules imply and the classes its class's rules imply.

    Null means no rule, never an empty array.
    """
    sub = adjacency.filter(F.col("level") == "subclass").select(F.col("lhs").alias("subclass"), F.col("rhs").alias("subclass_rhs"))
    cls = adjacency.filter(F.col("level") == "class").select(F.col("lhs").alias("class"), F.col("rhs").alias("class_rhs"))
    return (
        dimension.select("subclass", "class")
        .join(sub, "subclass", "left")
        .join(cls, "class", "left")
        .select("subclass", "class", "subclass_rhs", "class_rhs")
    )


def active_dimensions(attached: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Taxonomy subclasses that are dimensions, with position, class and rule lists."""
    return attached.join(vocabulary.select("subclass", "position"), "subclass").select(
        "position", "subclass", "class", "subclass_rhs", "class_rhs"
    )


@dataclass(frozen=True)
class Weights:
    """Weight of a dimension for a product, by the first relation that holds."""

    own_subclass: float = 1.0
    same_class: float = 0.5
    subclass_rule: float = 1.0
    class_rule: float = 0.25


def subclass_weights(
    dimension: DataFrame,
    dimensions: DataFrame,
    subclass_rules: DataFrame,
    class_rules: DataFrame,
    weights: Weights = Weights(),
) -> DataFrame:
    """Sparse affinity ``(subclass, dimension, weight)`` of every taxonomy subclass.

    For a product of subclass ``s`` and class ``c`` and a dimension ``d``, the
    first match wins: ``d = s``; ``class(d) = c``; a subclass rule
    ``d => s``; a class rule ``class(d) => c``; otherwise 0. Rules point from
    the dimension to the product. Each relation is an equi-join between
    small dimension tables; the union keeps, per cell, the weight of the
    highest-priority relation, and zero cells are dropped.
    """
    s = dimension.select("subclass", "class")
    d = dimensions.select(F.col("subclass").alias("dimension"), F.col("class").alias("dimension_class"))

    def tagged(df: DataFrame, priority: int, weight: float) -> DataFrame:
        return df.select("subclass", "dimension", F.lit(priority).alias("priority"), F.lit(float(weight)).alias("weight"))

    own = tagged(s.join(d, s["subclass"] == d["dimension"]), 1, weights.own_subclass)
    same = tagged(s.join(d, s["class"] == d["dimension_class"]), 2, weights.same_class)
    sub_rule = tagged(
        subclass_rules.select(F.col("lhs").alias("dimension"), F.col("rhs").alias("subclass")).join(d, "dimension").join(s, "subclass"),
        3,
        weights.subclass_rule,
    )
    class_rule = tagged(
        class_rules.select(F.col("lhs").alias("dimension_class"), F.col("rhs").alias("class"))
        .join(d, "dimension_class")
        .join(s, "class"),
        4,
        weights.class_rule,
    )
    cells = own.unionByName(same).unionByName(sub_rule).unionByName(class_rule)
    return (
        cells.groupBy("subclass", "dimension")
        .agg(F.min_by("weight", "priority").alias("weight"))
        .filter(F.col("weight") != 0)
    )


def product_vectors(taxonomy: DataFrame, weights: DataFrame) -> DataFrame:
    """``(product, dimension, weight)`` for every taxonomy product with a non-zero weight."""
    return taxonomy.select("product", "subclass").join(weights, "subclass").select("product", "dimension", "weight")


def _dense(sparse: DataFrame, key: str, dim: str, value: str, vocabulary: DataFrame) -> DataFrame:
    """Dense arrays aligned to vocabulary positions: ``key -> array<double>``."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, lists, width = batch.columns
            position, values = lists.flatten().flatten()
            wide = width[0].as_py() if len(keys) else 0
            dense = np.zeros((len(keys), wide))
            dense[np.repeat(np.arange(len(keys)), lists.value_lengths().to_numpy()), position.to_numpy()] = values.fill_null(0.0).to_numpy()
            ends = pa.array(np.arange(len(keys) + 1) * wide, pa.int32())
            yield pa.RecordBatch.from_arrays([keys, pa.ListArray.from_arrays(ends, pa.array(dense.ravel()))], [key, "vector"])

    width = vocabulary.agg(F.count("*")).scalar()
    placed = sparse.join(vocabulary.select(F.col("subclass").alias(dim), "position"), dim)
    cells = placed.groupBy(key).agg(F.collect_list(F.struct("position", value)).alias("cells"))
    kind = sparse.schema[key].dataType.simpleString()
    return cells.select(key, "cells", width.alias("width")).mapInArrow(fill, f"{key} {kind}, vector array<double>")


def customer_vectors_dense(vectors: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """One dense interest vector per customer, element ``i`` for vocabulary position ``i``."""
    return _dense(vectors, "customer_id", "subclass", "value", vocabulary)


def product_vectors_dense(taxonomy: DataFrame, weights: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """One dense affinity vector per taxonomy product, including all-zero ones.

    Built per subclass and then joined to the products by subclass.
    """
    width = vocabulary.agg(F.count("*")).scalar()
    per_subclass = _dense(weights, "subclass", "dimension", "weight", vocabulary)
    zeros = F.array_repeat(F.lit(0.0), width.cast("int"))
    return taxonomy.join(per_subclass, "subclass", "left").select(
        "product", "subclass", "class", F.coalesce("vector", zeros).alias("vector")
    )


def customer_top_interests(vectors: DataFrame, dimension: DataFrame, top: int = 5) -> DataFrame:
    """Each customer's ``top`` subclasses by interest value (rounded to 9 decimals), ties by subclass."""
    order = Window.partitionBy("customer_id").orderBy(F.round("value", 9).desc(), F.col("subclass").asc())
    ranked = vectors.join(dimension.select("subclass", "class"), "subclass").withColumn(
        "rank", F.row_number().over(order).cast("int")
    )
    return ranked.filter(F.col("rank") <= top).select("customer_id", "rank", "subclass", "class", "value")
