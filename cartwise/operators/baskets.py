"""Matching basket items to the taxonomy and the basket-level tables built on it.

The central table is the categorized item table
``(basket_id, customer_id, product, subclass, class)``: one row per distinct
known product of a basket. Repeats of a product in one basket count once,
two products of one subclass count twice, and unknown items vanish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORIZED = ["basket_id", "customer_id", "product", "subclass", "class"]


def categorize_items(baskets: DataFrame, taxonomy: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Match each distinct item of each basket to the taxonomy.

    ``baskets`` holds one row per basket with an ``items`` array (see
    :func:`cartwise.sources.feeds.distinct_baskets`). Items are de-duplicated
    inside the row before the explode, so no shuffle is needed for the
    ``(basket, product)`` de-duplication, and the join with the taxonomy is an
    equi-join on the product name (exact code-point comparison) that the
    planner can run as a broadcast hash join while the taxonomy is small.
    ``keep`` names further basket columns to carry along.
    """
    items = baskets.select(
        "basket_id", "customer_id", *keep, F.explode(F.array_distinct("items")).alias("product")
    )
    return items.join(taxonomy.select("product", "subclass", "class"), "product").select(*CATEGORIZED, *keep)


def categorize_item_rows(item_rows: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Like :func:`categorize_items` for baskets given as one row per item."""
    joined = item_rows.join(taxonomy.select("product", "subclass", "class"), "product")
    return joined.select(*CATEGORIZED).dropDuplicates(["basket_id", "product"])


def distinct_basket_items(categorized: DataFrame) -> DataFrame:
    """Per categorized basket, the sorted distinct subclasses and classes it touches."""
    return categorized.groupBy("basket_id").agg(
        F.array_sort(F.collect_set("subclass")).alias("subclasses"),
        F.array_sort(F.collect_set("class")).alias("classes"),
    )


def categorize_baskets(baskets: DataFrame, categorized: DataFrame) -> DataFrame:
    """Each categorized basket with its raw items and the sorted subclass and class lists, repeats kept."""
    lists = categorized.groupBy("basket_id").agg(
        F.array_sort(F.collect_list("subclass")).alias("subclass_items"),
        F.array_sort(F.collect_list("class")).alias("class_items"),
    )
    return baskets.select("basket_id", "customer_id", "items").join(lists, "basket_id")


def basket_subclass_counts(categorized: DataFrame) -> DataFrame:
    """Count vector of each basket: distinct products per ``(basket_id, subclass)``."""
    return categorized.groupBy("basket_id", "customer_id", "subclass").agg(F.count("*").alias("n"))


def purchase_history(categorized: DataFrame) -> DataFrame:
    """Distinct ``(customer_id, product)`` bought, with the number of baskets holding it.

    Keyed by customer and product together, so a customer holding a large
    share of all baskets is spread over many tasks.
    """
    return categorized.groupBy("customer_id", "product").agg(F.count("*").alias("baskets"))


def unknown_basket_products(baskets: DataFrame, taxonomy: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Cleaned item names that match no taxonomy product, ranked by basket count.

    ``quarantined`` lists product names removed from the taxonomy (conflicts
    and unclassified lines). Distinct customers are counted in two steps --
    first distinct ``(item, customer)`` pairs, keyed by both, then a count per
    item -- so a very common item is not funnelled through one task.
    """
    items = baskets.select("basket_id", "customer_id", F.explode(F.array_distinct("items")).alias("item"))
    unknown = items.join(taxonomy.select(F.col("product").alias("item")), "item", "left_anti")
    per_item = unknown.groupBy("item").agg(F.count("*").alias("baskets"))
    customers = (
        unknown.filter(F.col("customer_id").isNotNull())
        .select("item", "customer_id")
        .distinct()
        .groupBy("item")
        .agg(F.count("*").alias("customers"))
    )
    flagged = quarantined.select(F.col("product").alias("item")).distinct().withColumn("in_conflicts", F.lit(True))
    return (
        per_item.join(customers, "item", "left")
        .join(flagged, "item", "left")
        .select(
            "item",
            "baskets",
            F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
            F.coalesce("in_conflicts", F.lit(False)).alias("in_conflicts"),
        )
    )


def population_counts(categorized: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """One row: categorized baskets N, customers U, taxonomy products, dimensions and classes.

    Each count is its own small aggregation (distinct keys first, then a
    count), combined as scalar subqueries.
    """
    def distinct_count(col: str) -> F.Column:
        return categorized.select(col).distinct().agg(F.count("*")).scalar()

    return taxonomy.agg(F.count("*").alias("n_products")).select(
        distinct_count("basket_id").alias("n_baskets"),
        distinct_count("customer_id").alias("n_customers"),
        "n_products",
        distinct_count("subclass").alias("n_dimensions"),
        distinct_count("class").alias("n_classes"),
    )
