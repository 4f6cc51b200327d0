"""Explicit schemas of the raw input tables.

Jobs never infer a schema: each table is read with the schema below, and
:func:`cartwise.sources.tables.read_table` checks the stored file against it.
"""

from __future__ import annotations

from pyspark.sql import types as T

BASKET_LINES = T.StructType(
    [
        T.StructField("basket_id", T.LongType(), False),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("store_id", T.IntegerType(), False),
        T.StructField("checkout_ts", T.TimestampType(), False),
        T.StructField("received_ts", T.TimestampType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

WEB_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType(), False),
        T.StructField("customer_id", T.LongType(), False),
        T.StructField("placed_ts", T.TimestampType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("groceries", T.ArrayType(T.StringType(), True), False),
    ]
)

TAXONOMY_LINES = T.StructType(
    [
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("o_orderkey", T.LongType(), False),
        T.StructField("o_custkey", T.LongType(), True),
    ]
)

LINEITEM = T.StructType(
    [
        T.StructField("l_orderkey", T.LongType(), False),
        T.StructField("l_partkey", T.LongType(), True),
    ]
)

PART = T.StructType(
    [
        T.StructField("p_partkey", T.LongType(), False),
        T.StructField("p_name", T.StringType(), True),
    ]
)

LOYALTY_CARDS = T.StructType([T.StructField("customer_id", T.LongType(), False)])

#: Later deliveries of the till feed, in order of arrival.
TILL_DELIVERIES = [f"till_drop_{i}" for i in range(1, 6)]

SCHEMAS = {
    **dict.fromkeys(TILL_DELIVERIES, BASKET_LINES),
    "loyalty_cards": LOYALTY_CARDS,
    "basket_lines": BASKET_LINES,
    "web_orders": WEB_ORDERS,
    "taxonomy_lines": TAXONOMY_LINES,
    "orders": ORDERS,
    "lineitem": LINEITEM,
    "part": PART,
}
