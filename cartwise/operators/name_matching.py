"""Unknown item names matched to the products they most likely mean."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Most code points to insert, delete or replace.
EDITS = 2


@F.pandas_udf(T.StringType())
def folded(names: pd.Series) -> pd.Series:
    """Composed characters in lower case, with each run of white space and control characters as one space."""
    return names.map(lambda name: re.sub("[\0-\x20]+", " ", unicodedata.normalize("NFC", name).lower()))


def _parts(length: Column) -> Column:
    """Number, start (from 0) and size of the parts into which a product name of this length is cut, one more than the edits."""
    cut = [F.floor(length * i / (EDITS + 1)).cast("int") for i in range(EDITS + 2)]
    return F.array(*[F.struct(F.lit(i).alias("part"), cut[i].alias("start"), (cut[i + 1] - cut[i]).alias("size")) for i in range(EDITS + 1)])


def match_names(unknown: DataFrame, products: DataFrame) -> DataFrame:
    """The closest product of each item within two edits: ``(item, product, edits, choices, baskets)``.

    Two edits leave one of a product name's three parts whole, at most two
    places from where it was. So an item can only match products that share
    a part with it at such a place; an item has at most 75 of these, whatever
    its length, and only pairs that share one are compared. Names must hold
    the same digits in the same order, as digits tell pack sizes apart.
    """
    digits = F.regexp_replace("name", "[^0-9]", "")
    known = products.select("product", folded("product").alias("name")).withColumn("length", F.length("name"))
    known = known.select("product", F.col("name").alias("meant"), "length", digits.alias("digits"), F.inline(_parts(F.col("length"))))
    known = known.select("product", "meant", "length", "digits", "part", F.expr("substring(meant, start + 1, size)").alias("text"))

    items = unknown.select("item", "baskets", folded("item").alias("name")).withColumn("digits", digits)
    lengths = F.sequence(F.greatest(F.length("name") - EDITS, F.lit(0)), F.length("name") + EDITS)
    items = items.withColumn("length", F.explode(lengths)).select("*", F.inline(_parts(F.col("length"))))
    items = items.withColumn("at", F.explode(F.sequence(F.greatest(F.col("start") - EDITS, F.lit(0)), F.col("start") + EDITS)))
    items = items.withColumn("text", F.expr("substring(name, at + 1, size)")).filter(F.length("text") == F.col("size"))
    keys = ["length", "digits", "part", "text"]
    pairs = items.select("item", "baskets", "name", *keys).distinct().join(known, keys)
    near = pairs.select("item", "baskets", "product", F.levenshtein("name", "meant", EDITS).alias("edits")).filter("edits >= 0").distinct()
    counted = near.groupBy("item", "baskets", "edits").agg(F.min("product").alias("product"), F.count("*").alias("choices"))
    best = F.min_by(F.struct("product", "edits", "choices"), "edits").alias("best")
    return counted.groupBy("item", "baskets").agg(best).select("item", "best.*", "baskets")
