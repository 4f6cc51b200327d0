"""Parsing the two basket channels: the till feed and the web shop orders.

A till basket arrives as one text line of comma-separated product names, and
about 2% of baskets are delivered twice (a copy can lack the customer or
differ in other columns). Web orders arrive with their items already split, and a
few orders are exact copies. Both are reduced to one row per basket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.text import clean_items, split_items

STORE = "store"
WEB = "web"

BASKET_COLUMNS = ["basket_id", "customer_id", "channel", "event_ts", "items"]


def read_baskets(lines: DataFrame) -> DataFrame:
    """One row per distinct till basket: ``(basket_id, customer_id, items)``.

    Redelivered copies collapse to one row (see :func:`fold_copies`); the
    line is parsed after the collapse, so each basket is parsed once.
    Anonymous baskets keep a null customer.
    """
    one = fold_copies(lines.select("basket_id", "customer_id", "line"))
    return one.select("basket_id", "customer_id", split_items("line").alias("items"))


def fold_copies(rows: DataFrame) -> DataFrame:
    """One row per ``basket_id``, each column the least value among the basket's copies.

    Where a redelivery lost a value (a null customer), the known value is kept,
    and the choice never depends on arrival order or on how input is split.
    """
    others = [c for c in rows.columns if c != "basket_id"]
    return rows.groupBy("basket_id").agg(*[F.min(c).alias(c) for c in others])


def basket_ids(lines_with_position: DataFrame) -> DataFrame:
    """Number stored rows by their position: ``(line_index, line, basket_id)``.

    The input must come from a Parquet scan (see :func:`positioned_rows`). Rows
    of one file keep file order and files are taken in ascending path order.
    The index is the row's position inside its file plus the number of rows in
    all earlier files, so it does not depend on how the files are split for
    reading and never needs a window over all rows.
    """
    per_file = lines_with_position.groupBy("file_path").agg(F.count("*").alias("rows"))
    offsets = per_file.select(
        "file_path",
        (F.sum("rows").over(_file_order()) - F.col("rows")).alias("offset"),
    )
    return lines_with_position.join(offsets, "file_path").select(
        (F.col("offset") + F.col("row_index")).alias("line_index"), "line", "basket_id"
    )


def _file_order():
    from pyspark.sql import Window

    return Window.orderBy("file_path").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def positioned_rows(raw_scan: DataFrame, *columns: str) -> DataFrame:
    """Expose the file path and the row's index inside its Parquet file."""
    return raw_scan.select(
        *columns,
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.row_index").alias("row_index"),
    )


def pseudo_customer(basket_id: Column, seed: int, n: int) -> Column:
    """Deterministic bucket in ``[0, n)`` for a basket without a customer.

    The bucket is the first 8 hex digits of MD5 of ``"<seed>:<basket_id>"``,
    read as an unsigned integer, modulo ``n``.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), basket_id.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(n).cast("long"))


def assign_customers(lines: DataFrame, seed: int = 0, n: int = 1000) -> DataFrame:
    """Give every distinct till basket a customer: ``(basket_id, customer_id, pseudo)``."""
    one = fold_copies(lines.select("basket_id", "customer_id"))
    pseudo = F.col("customer_id").isNull()
    return one.select(
        "basket_id",
        F.when(pseudo, pseudo_customer(F.col("basket_id"), seed, n)).otherwise(F.col("customer_id")).alias("customer_id"),
        pseudo.alias("pseudo"),
    )


def till_basket_rows(lines: DataFrame) -> DataFrame:
    """Till rows in the common raw shape, one per delivered row: copies, anonymous baskets and raw text are kept."""
    return lines.select(
        "basket_id",
        "customer_id",
        F.lit(STORE).alias("channel"),
        F.col("checkout_ts").alias("event_ts"),
        "line",
        F.lit(None).cast("array<string>").alias("items"),
    )


def web_basket_rows(orders: DataFrame) -> DataFrame:
    """Web orders that were not cancelled, in the common raw shape (copies kept)."""
    placed = (F.col("status") != F.lit("cancelled")) & F.col("customer_id").isNotNull()  # an order always has a customer
    return orders.filter(placed).select(
        F.col("order_id").alias("basket_id"),
        "customer_id",
        F.lit(WEB).alias("channel"),
        F.col("placed_ts").alias("event_ts"),
        F.lit(None).cast("string").alias("line"),
        F.col("groceries").alias("items"),
    )


def basket_rows(lines: DataFrame, orders: DataFrame | None) -> DataFrame:
    """Raw baskets of both channels, one row per delivery (copies kept)."""
    rows = till_basket_rows(lines)
    return rows if orders is None else rows.unionByName(web_basket_rows(orders))


def clean_baskets(folded: DataFrame) -> DataFrame:
    """Identified baskets with their cleaned items, from one raw row per basket."""
    items = F.coalesce(split_items("line"), clean_items("items")).alias("items")
    return folded.filter(F.col("customer_id").isNotNull()).select("basket_id", "customer_id", "channel", "event_ts", items)


def distinct_baskets(rows: DataFrame) -> DataFrame:
    """Collapse delivered copies to one row per ``basket_id``, then drop anonymous baskets and clean the items.

    Copies are folded by :func:`fold_copies` while they are raw, so a copy that
    lacks the customer or has another line counts like any other. This is the
    single shuffle of the basket side: everything keyed by basket downstream
    reuses its partitioning on ``basket_id``.
    """
    return clean_baskets(fold_copies(rows))


def all_baskets(lines: DataFrame, orders: DataFrame | None) -> DataFrame:
    """One row per identified basket of both channels: ``(basket_id, customer_id, channel, items)``."""
    return distinct_baskets(basket_rows(lines, orders)).select("basket_id", "customer_id", "channel", "items")
