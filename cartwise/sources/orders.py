"""Reading order tables as baskets of parts with a two-level part taxonomy.

Each line item is an item of basket ``l_orderkey`` bought by the order's
customer; the product is ``l_partkey``. A part's subclass is its name and its
class the name's second space-separated word, which makes a strict tree by
construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_item_rows(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """``(basket_id, customer_id, product)`` per line item whose order and keys exist."""
    items = lineitem.select(F.col("l_orderkey").alias("basket_id"), F.col("l_partkey").alias("product")).filter(
        F.col("product").isNotNull()
    )
    owners = orders.select(F.col("o_orderkey").alias("basket_id"), F.col("o_custkey").alias("customer_id")).filter(
        F.col("customer_id").isNotNull()
    )
    return items.join(owners, "basket_id")


def part_taxonomy(part: DataFrame) -> DataFrame:
    """``(product, class, subclass)`` for every part whose name has at least two words."""
    words = F.split(F.col("p_name"), " ", -1)
    return (
        part.select(F.col("p_partkey").alias("product"), F.col("p_name").alias("subclass"), F.get(words, 1).alias("class"))
        .filter(F.col("subclass").isNotNull() & F.col("class").isNotNull())
    )
