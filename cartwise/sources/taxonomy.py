"""Reading and validating the two-level product taxonomy.

Each raw line reads ``product, Class/Subclass[/Leaf]``: the product is the
text before the first comma, the path lies between the first and the second
comma, and the path's first two ``/`` segments are the class and the
subclass. The file is dirty (headers, blank lines, padding, unclassified and
repeated products) and is not guaranteed to be a tree, so the taxonomy the
model uses is validated: a product with two entries, or a subclass listed
under two classes, is removed and reported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.text import strip_controls

UNUSABLE_LEVELS = ["", "?"]

PRODUCT_CONFLICT = "product_conflict"
SUBCLASS_CONFLICT = "subclass_conflict"


def read_taxonomy(lines: DataFrame) -> DataFrame:
    """Split raw lines into ``(line_no, product, path)``.

    ``path`` is null when the line has no comma; text after a second comma is
    ignored. No line is dropped.
    """
    parts = F.split(F.col("line"), ",", 3)
    return lines.select(
        "line_no",
        strip_controls(F.get(parts, 0)).alias("product"),
        strip_controls(F.get(parts, 1)).alias("path"),
    )


def taxonomy_levels(entries: DataFrame) -> DataFrame:
    """Add ``categories``, ``class`` and ``subclass`` to the rows of :func:`read_taxonomy`.

    The path is split on every ``/``, each segment trimmed, and padded with
    empty strings to at least two segments; a null path gives two empty
    strings.
    """
    segments = F.transform(F.split(F.coalesce(F.col("path"), F.lit("")), "/", -1), strip_controls)
    padded = F.when(F.size(segments) >= 2, segments).otherwise(
        F.concat(segments, F.array_repeat(F.lit(""), F.lit(2) - F.size(segments)))
    )
    return (
        entries.select("line_no", "product", "path", padded.alias("categories"))
        .select(
            "line_no",
            "product",
            "path",
            "categories",
            F.get("categories", 0).alias("class"),
            F.get("categories", 1).alias("subclass"),
        )
    )


def _usable(col: str) -> F.Column:
    return ~F.col(col).isin(*UNUSABLE_LEVELS)


def is_classified() -> F.Column:
    return (F.col("product") != F.lit("")) & _usable("class") & _usable("subclass")


def classified_products(levels: DataFrame) -> DataFrame:
    """Distinct usable entries ``(product, class, subclass)``; a product may still repeat."""
    return levels.filter(is_classified()).select("product", "class", "subclass").distinct()


def unclassified_products(levels: DataFrame) -> DataFrame:
    """Lines dropped by :func:`classified_products`, with the first reason that applies."""
    reason = (
        F.when(F.col("product") == F.lit(""), F.lit("empty_product"))
        .when(F.col("path").isNull(), F.lit("no_path"))
        .when(~_usable("class"), F.lit("no_class"))
        .otherwise(F.lit("no_subclass"))
    )
    return levels.filter(~is_classified()).select("line_no", "product", reason.alias("reason"))


@dataclass(frozen=True)
class ValidatedTaxonomy:
    """A taxonomy that is a strict tree, and the entries removed to make it one."""

    products: DataFrame
    """``(product, subclass, class)``, one row per product."""
    conflicts: DataFrame
    """``(product, class, subclass, reason)``, one row per removed entry."""


def validate_taxonomy(classified: DataFrame) -> ValidatedTaxonomy:
    """Make the classified entries a tree.

    First every product with more than one distinct entry is removed; then,
    among the rest, every product whose subclass occurs with more than one
    class. Both steps are aggregations plus anti joins, so no group is
    collected and the steps scale with the catalogue.
    """
    entries = classified.select("product", "class", "subclass")
    repeated = entries.groupBy("product").agg(F.count("*").alias("entries")).filter(F.col("entries") > 1).select("product")
    single = entries.join(repeated, "product", "left_anti")
    split_subclasses = (
        single.select("subclass", "class")
        .distinct()
        .groupBy("subclass")
        .agg(F.count("*").alias("classes"))
        .filter(F.col("classes") > 1)
        .select("subclass")
    )
    products = single.join(split_subclasses, "subclass", "left_anti").select("product", "subclass", "class")
    conflicts = (
        entries.join(repeated, "product", "left_semi")
        .withColumn("reason", F.lit(PRODUCT_CONFLICT))
        .unionByName(single.join(split_subclasses, "subclass", "left_semi").withColumn("reason", F.lit(SUBCLASS_CONFLICT)))
        .select("product", "class", "subclass", "reason")
    )
    return ValidatedTaxonomy(products, conflicts)


def parse_taxonomy(lines: DataFrame) -> ValidatedTaxonomy:
    """Raw ``(line_no, line)`` rows to a validated taxonomy."""
    return validate_taxonomy(classified_products(taxonomy_levels(read_taxonomy(lines))))


def subclass_dimension(taxonomy: DataFrame) -> DataFrame:
    """Distinct subclasses with their class and product count: ``(subclass, class, products)``."""
    return taxonomy.groupBy("subclass", "class").agg(F.count("*").alias("products"))
