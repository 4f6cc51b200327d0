"""Reports over the feeds and the recommendations: feed quality, lateness, coverage, evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.text import split_items, utc_day

HOUR_MICROS = 3_600_000_000


def _delay_micros() -> Column:
    return F.unix_micros("received_ts") - F.unix_micros("checkout_ts")


def delivered_baskets(lines: DataFrame) -> DataFrame:
    """One row per till basket with its earliest arrival and how many rows carried it."""
    return lines.groupBy("basket_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("store_id").alias("store_id"),
        F.min("checkout_ts").alias("checkout_ts"),
        F.min("received_ts").alias("received_ts"),
        F.count("*").alias("copies"),
        F.min("line").alias("line"),
    )


def late_baskets(lines: DataFrame) -> DataFrame:
    """Per store and UTC checkout day: baskets, late baskets (over one hour) and the largest delay in seconds."""
    per_basket = delivered_baskets(lines).select("store_id", utc_day("checkout_ts").alias("day"), _delay_micros().alias("delay"))
    return per_basket.groupBy("store_id", "day").agg(
        F.count("*").alias("baskets"),
        F.count(F.when(F.col("delay") > HOUR_MICROS, True)).alias("late"),
        F.floor(F.max("delay") / F.lit(1_000_000)).cast("long").alias("max_delay_s"),
    )


def feed_quality_report(lines: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Daily validation of the till feed by UTC checkout day."""
    baskets = delivered_baskets(lines).select(
        utc_day("checkout_ts").alias("day"),
        "copies",
        F.col("customer_id").isNull().alias("anonymous"),
        split_items("line").alias("items"),
        (_delay_micros() > HOUR_MICROS).alias("late"),
    )
    daily = baskets.groupBy("day").agg(
        F.sum("copies").alias("rows"),
        F.count("*").alias("baskets"),
        F.count(F.when(F.col("copies") > 1, True)).alias("redelivered"),
        F.count(F.when(F.col("anonymous"), True)).alias("anonymous"),
        F.count(F.when(F.size("items") == 0, True)).alias("empty"),
        F.sum(F.size("items")).cast("long").alias("items"),
        F.count(F.when(F.col("late"), True)).alias("late"),
    )
    unknown = (
        baskets.select("day", F.explode("items").alias("product"))
        .join(taxonomy.select("product"), "product", "left_anti")
        .groupBy("day")
        .agg(F.count("*").alias("unknown_items"))
    )
    return daily.join(unknown, "day", "left").select(
        "day", "rows", "baskets", "redelivered", "anonymous", "empty", "items",
        F.coalesce("unknown_items", F.lit(0)).cast("long").alias("unknown_items"), "late",
    )


def product_recommendation_counts(recommendations: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """How often each taxonomy product is recommended, how often first, and its mean rank."""
    per_product = recommendations.groupBy("product").agg(
        F.count("*").alias("customers"),
        F.count(F.when(F.col("rank") == 1, True)).alias("first_place"),
        F.avg("rank").alias("mean_rank"),
    )
    return taxonomy.select("product", "subclass", "class").join(per_product, "product", "left").select(
        "product",
        "subclass",
        "class",
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        F.coalesce("first_place", F.lit(0)).cast("long").alias("first_place"),
        "mean_rank",
    )


def recommendation_lists(recommendations: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per customer with the ordered ``(product, score)`` list; empty, not null, when none."""
    lists = recommendations.groupBy("customer_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "product", "score"))).alias("ranked")
    )
    entries = F.transform("ranked", lambda e: F.struct(e["product"].alias("product"), e["score"].alias("score")))
    joined = customers.select("customer_id").join(lists, "customer_id", "left")
    empty = F.array().cast(joined.schema["ranked"].dataType)
    return joined.select("customer_id", F.coalesce("ranked", empty).alias("ranked")).select(
        "customer_id", entries.alias("recommendations"), F.size("ranked").cast("int").alias("n")
    )


def approx_customers_per_subclass(categorized: DataFrame) -> DataFrame:
    """Distinct customers per subclass, exactly.

    Repeats are dropped before the shuffle, which then carries at most one row
    per customer and subclass from each task, so a sketch would save little.
    """
    pairs = categorized.select("subclass", "customer_id").distinct()
    return pairs.groupBy("subclass").agg(F.count("customer_id").alias("customers"))


def approx_basket_size_quantiles(categorized: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of basket size (distinct known products) per channel."""
    sizes = categorized.groupBy("basket_id", "channel").agg(F.count("*").alias("size"))
    qs = [float(q) for q in quantiles]
    per_channel = sizes.groupBy("channel").agg(F.percentile_approx("size", qs, accuracy).alias("values"))
    return per_channel.select(
        "channel",
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values").alias("value"))).alias("z"),
    ).select("channel", F.col("z.q").alias("q"), F.col("z.value").cast("long").alias("value"))


def holdout_hit_rate(recommendations: DataFrame, test_items: DataFrame) -> DataFrame:
    """Hit rate and precision of lists made before a cutoff against products bought after it.

    ``test_items`` are the categorized ``(customer_id, product)`` rows of the
    test baskets. Only customers with a list and a test purchase are
    evaluated.
    """
    bought = test_items.select("customer_id", "product").distinct()
    evaluated = recommendations.select("customer_id").distinct().join(bought.select("customer_id").distinct(), "customer_id")
    recs = recommendations.select("customer_id", "product").join(evaluated, "customer_id", "left_semi")
    hits = recs.join(bought, ["customer_id", "product"], "left_semi")
    per_customer = hits.groupBy("customer_id").agg(F.count("*").alias("hits"))
    customers = evaluated.agg(F.count("*")).scalar()
    hit_customers = per_customer.agg(F.count("*")).scalar()
    recommended = recs.agg(F.count("*")).scalar()
    hit_products = hits.agg(F.count("*")).scalar()
    return evaluated.sparkSession.range(1).select(
        customers.alias("customers"),
        hit_customers.alias("hits"),
        F.try_divide(hit_customers.cast("double"), customers.cast("double")).alias("hit_rate"),
        F.try_divide(hit_products.cast("double"), recommended.cast("double")).alias("precision"),
    )
