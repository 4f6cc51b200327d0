"""Every query of the library as a job over a folder of raw tables.

Each function takes a Spark session and the folder holding the tables
(``basket_lines``, ``web_orders``, ``taxonomy_lines`` and, for the order
variant, ``orders``, ``lineitem``, ``part``) as Parquet files, and returns
the result as a DataFrame. Jobs that publish a table write it under the
shared folder named by ``spark.checkpoint.dir`` and return the committed
rows.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import audiences as A
from cartwise.operators import baskets as B
from cartwise.operators import name_matching, neighbours
from cartwise.operators import reports as Rep
from cartwise.operators import rules as R
from cartwise.operators import scoring as S
from cartwise.operators import segments as Seg
from cartwise.operators import vectors as V
from cartwise.plans import ingest, refresh
from cartwise.plans.model import ORDER_TABLE_PARAMS, BasketModel, FeedTables, RecommenderParams
from cartwise.session import job_folder, stage_table
from cartwise.sources import feeds, sinks, taxonomy as tax
from cartwise.sources.orders import order_item_rows, part_taxonomy
from cartwise.sources.tables import load, read_table, table_path
from cartwise.sources.schemas import BASKET_LINES, TILL_DELIVERIES

DEFAULT = RecommenderParams()
HOLDOUT_CUTOFF = datetime(2026, 6, 1, tzinfo=timezone.utc)


def feed_tables(spark: SparkSession, data_dir: str, with_web: bool = True) -> FeedTables:
    return FeedTables(
        load(spark, data_dir, "basket_lines"),
        load(spark, data_dir, "web_orders") if with_web else None,
        load(spark, data_dir, "taxonomy_lines"),
    )


def _model(spark: SparkSession, data_dir: str, params: RecommenderParams = DEFAULT) -> BasketModel:
    return feed_tables(spark, data_dir).model(params)


def _taxonomy(spark: SparkSession, data_dir: str) -> tax.ValidatedTaxonomy:
    return tax.parse_taxonomy(load(spark, data_dir, "taxonomy_lines"))


def quarantine_conflicts(spark: SparkSession, data_dir: str, taxonomy: tax.ValidatedTaxonomy) -> None:
    """Publish the taxonomy entries removed by validation as the quarantine table of ``data_dir``."""
    sinks.publish(taxonomy.conflicts, job_folder(spark, "taxonomy_conflicts", data_dir))


def _levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return tax.taxonomy_levels(tax.read_taxonomy(load(spark, data_dir, "taxonomy_lines")))


# -- sources ----------------------------------------------------------------
def read_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_baskets(load(spark, data_dir, "basket_lines"))


def basket_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = spark.read.parquet(table_path(data_dir, "basket_lines"))
    return feeds.basket_ids(feeds.positioned_rows(raw, "line", "basket_id"))


def assign_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.assign_customers(load(spark, data_dir, "basket_lines"), seed=0, n=1000)


def read_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    return tax.read_taxonomy(load(spark, data_dir, "taxonomy_lines"))


def taxonomy_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _levels(spark, data_dir).select("line_no", "product", "categories", "class", "subclass")


def classified_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return tax.classified_products(_levels(spark, data_dir))


def product_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated taxonomy; the removed entries are written to the quarantine table."""
    taxonomy = _taxonomy(spark, data_dir)
    quarantine_conflicts(spark, data_dir, taxonomy)
    return taxonomy.products


def taxonomy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _taxonomy(spark, data_dir).conflicts


def unclassified_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return tax.unclassified_products(_levels(spark, data_dir))


def subclass_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return tax.subclass_dimension(_taxonomy(spark, data_dir).products)


def all_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    t = feed_tables(spark, data_dir)
    return t.baskets.select("basket_id", "customer_id", "channel", "items")


def ingest_basket_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, table_path(data_dir, "basket_lines"), BASKET_LINES, "basket_lines")
    return ingest.ingest_basket_feed(lines, job_folder(spark, "ingest_basket_feed", data_dir))


# -- baskets ----------------------------------------------------------------
def categorize_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_tables(spark, data_dir).categorized()


def distinct_basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.distinct_basket_items(feed_tables(spark, data_dir).categorized())


def categorize_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    t = feed_tables(spark, data_dir)
    return B.categorize_baskets(t.baskets, t.categorized())


def unknown_basket_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = feed_tables(spark, data_dir)
    quarantined = t.taxonomy.conflicts.select("product").unionByName(
        tax.unclassified_products(_levels(spark, data_dir)).select("product")
    )
    return B.unknown_basket_products(t.baskets, t.taxonomy.products, quarantined)


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.purchase_history(feed_tables(spark, data_dir).categorized())


def population_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = feed_tables(spark, data_dir)
    return B.population_counts(t.categorized(), t.taxonomy.products)


def basket_subclass_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.basket_subclass_counts(feed_tables(spark, data_dir).categorized())


# -- rules ------------------------------------------------------------------
def level_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return R.level_item_counts(m.sets, m.n_baskets)


def item_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.item_pair_counts(_model(spark, data_dir).sets)


def class_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).class_rules


def subclass_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).subclass_rules


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.frequent_itemsets(_model(spark, data_dir).sets, min_support=0.01)


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.association_rules(_model(spark, data_dir).sets, min_support=0.01, min_confidence=0.4)


def rule_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).adjacency


def attach_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).attached


def active_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).active


def mine_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine both rule levels, quarantine taxonomy conflicts, and publish the rules table."""
    tables = feed_tables(spark, data_dir)
    quarantine_conflicts(spark, data_dir, tables.taxonomy)
    rules = tables.model(DEFAULT).rules
    return sinks.publish_and_read(rules, job_folder(spark, "mine_basket_rules", data_dir))


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, subclasses and classes often bought together, without redundant sets."""
    items = stage_table(feed_tables(spark, data_dir).categorized())
    levels = [items.select("basket_id", F.lit(c).alias("level"), F.col(c).alias("item")) for c in ("product", "subclass", "class")]
    sets = reduce(DataFrame.unionByName, levels).groupBy("basket_id", "level").agg(F.collect_set("item").alias("items"))
    return R.closed_itemsets(stage_table(sets.select("level", "items")), min_support=0.01)


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which order customers take up new subclasses."""
    t = feed_tables(spark, data_dir)
    return R.purchase_sequences(B.categorize_items(t.baskets, t.taxonomy.products, keep=("event_ts",)), min_support=0.1)


def basket_rule_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    rules = R.association_rules(m.sets, 0.01, 0.4, levels=(R.SUBCLASS,))
    return R.basket_rule_predictions(m.sets, rules)


def approx_subclass_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return R.frequent_pair_counts(m.sets, m.n_baskets, min_support=0.01, epsilon=0.001)


def sampled_subclass_rules(spark: SparkSession, data_dir: str, fraction: float = 0.5, seed: int = 0) -> DataFrame:
    """Subclass pair rules of a deterministic sample of baskets, drawn by id before anything is parsed."""
    tables = feed_tables(spark, data_dir)
    lines = R.sample_baskets(tables.basket_lines, fraction, seed)
    web = R.sample_baskets(tables.web_orders.withColumnRenamed("order_id", "basket_id"), fraction, seed)
    m = replace(tables, basket_lines=lines, web_orders=web.withColumnRenamed("basket_id", "order_id")).model()
    rules = R.pair_rules(m.sets, R.SUBCLASS, m.n_baskets, 0.01, 0.4)
    return rules.select("*", m.n_baskets.cast("long").alias("sample_baskets"), F.lit(float(fraction)).alias("fraction"))


# -- vectors ----------------------------------------------------------------
def subclass_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.subclass_vocabulary(feed_tables(spark, data_dir).categorized())


def customer_subclass_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.customer_subclass_counts(feed_tables(spark, data_dir).categorized())


def customer_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).shares


def mean_subclass_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).means


def customer_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).vectors


def product_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).product_vectors


def customer_vectors_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return V.customer_vectors_dense(m.vectors, m.vocabulary)


def product_vectors_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return V.product_vectors_dense(m.taxonomy, m.weights, m.vocabulary)


def customer_top_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return V.customer_top_interests(m.vectors, m.dimension)


# -- scores and lists -------------------------------------------------------
def subclass_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).subclass_scores.select("customer_id", "subclass", "score")


def cosine_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).cosine_scores


def exclude_purchased(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).candidates


def rank_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).ranked


def diversify(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).diversified


def recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship job: quarantine taxonomy conflicts, build the lists, publish the recommendations table."""
    tables = feed_tables(spark, data_dir)
    quarantine_conflicts(spark, data_dir, tables.taxonomy)
    recs = tables.model(DEFAULT).recommendations
    return sinks.publish_and_read(recs, job_folder(spark, "recommend", data_dir))


def recommend_no_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir, DEFAULT.without_rules()).recommendations


def recommendation_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    lists = Rep.recommendation_lists(m.recommendations, m.customers)
    return sinks.publish_and_read(lists, job_folder(spark, "recommendation_lists", data_dir))


def refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the lists from all baskets and replace both result tables by one commit."""
    tables = feed_tables(spark, data_dir)
    quarantine_conflicts(spark, data_dir, tables.taxonomy)
    m = tables.model(DEFAULT)
    recs = m.keep(m.recommendations)
    both = {"recommendations": recs, "lists": Rep.recommendation_lists(recs, m.customers)}
    path = sinks.publish_together(both, job_folder(spark, "refresh_recommendations", data_dir))
    return spark.read.schema(recs.schema).parquet(f"{path}/recommendations")


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations brought up to date with each later delivery of the till feed, from running counts."""
    tables, root = feed_tables(spark, data_dir), job_folder(spark, "incremental_refresh", data_dir)
    products = stage_table(tables.taxonomy.products)
    refresh.take_delivery(root, 0, tables.basket_lines, products, tables.web_orders)
    for number, name in enumerate(TILL_DELIVERIES, 1):
        refresh.take_delivery(root, number, load(spark, data_dir, name), products)
    return refresh.current_recommendations(spark, root)


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return S.explain_recommendations(m.keep(m.recommendations), m.vectors, m.weights)


def product_recommendation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return Rep.product_recommendation_counts(m.recommendations, m.taxonomy)


def holdout_hit_rate(spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_CUTOFF) -> DataFrame:
    t = feed_tables(spark, data_dir)
    before = F.col("event_ts") < F.lit(cutoff)
    baskets = stage_table(t.baskets)
    train = t.model(DEFAULT, baskets=baskets.filter(before))
    test_items = t.categorized(baskets.filter(~before), train.taxonomy)
    return Rep.holdout_hit_rate(train.keep(train.recommendations), train.keep(test_items))


def recommend_with_pseudo_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend with anonymous till baskets spread over deterministic pseudo-customers."""
    lines = load(spark, data_dir, "basket_lines")
    orders = load(spark, data_dir, "web_orders")
    folded = feeds.fold_copies(feeds.basket_rows(lines, orders))
    bucket = feeds.pseudo_customer(F.col("basket_id"), seed=0, n=1000)
    named = folded.withColumn("customer_id", F.coalesce("customer_id", bucket))
    baskets = stage_table(feeds.clean_baskets(named))
    pseudo_baskets = folded.filter("customer_id is null").select(bucket.alias("customer_id"), F.lit(True).alias("pseudo"))
    model = FeedTables(lines, orders, load(spark, data_dir, "taxonomy_lines")).model(DEFAULT, baskets=baskets)
    return model.recommendations.join(pseudo_baskets.distinct(), "customer_id", "left").select(
        "customer_id", "rank", "product", "subclass", "class", "score", F.coalesce("pseudo", F.lit(False)).alias("pseudo")
    )


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every product page: the ten products that most typically share a basket with the product."""
    return R.companions(feed_tables(spark, data_dir).categorized(), most=10)


def recommend_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most popular products, spread over subclasses and classes, for every customer without a known purchase."""
    tables = feed_tables(spark, data_dir)
    categorized = stage_table(tables.categorized())
    known = [load(spark, data_dir, "loyalty_cards"), tables.basket_lines, tables.web_orders]
    customers = reduce(DataFrame.union, [t.select("customer_id") for t in known]).filter("customer_id is not null").distinct()
    newcomers = customers.join(categorized.select("customer_id"), "customer_id", "left_anti")
    return S.popular_products(newcomers, categorized, DEFAULT.subclass_cap, DEFAULT.class_cap, DEFAULT.list_size)


def product_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every product, the hundred customers to promote it to."""
    m = _model(spark, data_dir)
    return A.product_audiences(m.positives, m.taxonomy, m.history, most=100)


def _segments(m: BasketModel) -> DataFrame:
    shares = m.keep(m.shares)
    profiles = V.customer_vectors_dense(shares.withColumnRenamed("share", "value"), m.vocabulary)
    return m.keep(Seg.customer_segments(profiles, k=10))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten groups of customers with similar spending."""
    return _segments(_model(spark, data_dir))


def recommend_from_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists chosen from what is popular among customers with similar spending."""
    m = _model(spark, data_dir)
    segments, p = _segments(m), m.params
    popular = Seg.popular_in_segments(segments, m.history, most=100)
    return Seg.recommend_from_segments(
        segments, popular, m.taxonomy, m.history, m.positives, m.fillers, p.subclass_cap, p.class_cap, p.list_size
    )


# -- reports over the feeds ---------------------------------------------------
def late_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return Rep.late_baskets(load(spark, data_dir, "basket_lines"))


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, table_path(data_dir, "basket_lines"), BASKET_LINES, "basket_lines")
    return Rep.feed_quality_report(lines, _taxonomy(spark, data_dir).products)


def approx_customers_per_subclass(spark: SparkSession, data_dir: str) -> DataFrame:
    return Rep.approx_customers_per_subclass(feed_tables(spark, data_dir).categorized())


def approx_basket_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = feed_tables(spark, data_dir)
    categorized = B.categorize_items(t.baskets, t.taxonomy.products, keep=("channel",))
    return Rep.approx_basket_size_quantiles(categorized)


# -- the order tables read as baskets of parts --------------------------------
def order_model(spark: SparkSession, data_dir: str, params: RecommenderParams = ORDER_TABLE_PARAMS) -> BasketModel:
    parts = tax.validate_taxonomy(part_taxonomy(load(spark, data_dir, "part"))).products
    items = order_item_rows(load(spark, data_dir, "orders"), load(spark, data_dir, "lineitem"))
    return BasketModel(B.categorize_item_rows(items, parts), parts, params)


def order_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_model(spark, data_dir).recommendations


def order_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_model(spark, data_dir).rules


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every customer, the ten others with the most similar interests."""
    return neighbours.similar_customers(_model(spark, data_dir).vectors, most=10)


def match_unknown_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product that every unknown item name most likely means, where one is within two edits."""
    return name_matching.match_names(unknown_basket_products(spark, data_dir), product_taxonomy(spark, data_dir))
