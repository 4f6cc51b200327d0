"""The recommender as a graph of lazily built DataFrames.

:class:`BasketModel` takes the categorized items and the validated taxonomy
and exposes every intermediate table -- rules, vectors, scores, lists -- as a
property. Properties are built on first use and shared, so one Spark plan
that asks for several tables reuses the same subplans (and Spark reuses
their exchanges). The driver gets counts, the weights between subclasses and
the frequent itemsets, none of which grow with the baskets.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.operators import baskets as B
from cartwise.operators import rules as R
from cartwise.operators import scoring as S
from cartwise.operators import vectors as V
from cartwise.session import stage_folder, stage_table
from cartwise.sources import feeds
from cartwise.sources.taxonomy import ValidatedTaxonomy, parse_taxonomy, subclass_dimension


@dataclass(frozen=True)
class RecommenderParams:
    """Thresholds, weights, caps and list size of the recommender (defaults as published)."""

    class_min_support: float = 0.01
    class_min_confidence: float = 0.4
    subclass_min_support: float = 0.01
    subclass_min_confidence: float = 0.4
    weights: V.Weights = field(default_factory=V.Weights)
    subclass_cap: int = 1
    class_cap: int = 2
    list_size: int = 10
    use_rules: bool = True

    def without_rules(self) -> "RecommenderParams":
        return replace(self, use_rules=False)

    def __post_init__(self) -> None:
        """Weights must let a subclass that the customer bought always score above zero; the bounded candidates rely on it."""
        w = self.weights
        if w.own_subclass <= 0 or min(w.same_class, w.subclass_rule, w.class_rule) < 0:
            raise ValueError("the own-subclass weight must be positive and no weight negative")


ORDER_TABLE_PARAMS = RecommenderParams(
    class_min_support=0.01,
    class_min_confidence=0.4,
    subclass_min_support=0.004,
    subclass_min_confidence=0.07,
)


#: Rows of the customer-product grid for one task, few enough to be sorted in memory.
GRID_ROWS = 1_000_000


class BasketModel:
    """All tables of the recommender over ``categorized`` items and a ``taxonomy``.

    ``categorized`` has one row per distinct ``(basket_id, product)`` with
    ``customer_id``, ``subclass`` and ``class``; ``taxonomy`` one row per
    product with ``subclass`` and ``class``.
    """

    def __init__(
        self,
        categorized: DataFrame,
        taxonomy: DataFrame,
        params: RecommenderParams = RecommenderParams(),
        materialize: bool = True,
        staged: tuple[str, ...] = (),
    ):
        self.spark = categorized.sparkSession
        self.materialize = materialize
        self.stage_root = stage_folder(self.spark) if materialize else None
        self._categorized = categorized
        self._taxonomy = taxonomy
        self._staged = set(staged)
        self.params = params

    def keep(self, df: DataFrame) -> DataFrame:
        """Cut the lineage of a table that several later plans read.

        The table is written once as Parquet into this run's folder under the
        shared checkpoint root and read back. Later plans start from the
        files instead of repeating (and nesting) its whole plan, the reader
        gets file statistics for join planning and column pruning, and a lost
        executor does not force recomputation from the raw feeds.
        """
        return stage_table(df, self.stage_root) if self.materialize else df

    @cached_property
    def categorized(self) -> DataFrame:
        return self._categorized if "categorized" in self._staged else self.keep(self._categorized)

    @cached_property
    def taxonomy(self) -> DataFrame:
        return self._taxonomy if "taxonomy" in self._staged else self.keep(self._taxonomy)

    # -- population -------------------------------------------------------
    @cached_property
    def sets(self) -> DataFrame:
        return self.keep(B.distinct_basket_items(self.categorized))

    @cached_property
    def n_baskets(self) -> Column:
        """N, the number of categorized baskets (one count, computed once)."""
        return F.lit(self.sets.count()).cast("long")

    @cached_property
    def n_customers(self) -> Column:
        """U, the number of customers with a categorized item."""
        return F.lit(self.customers.count()).cast("long")

    @cached_property
    def population(self) -> DataFrame:
        return B.population_counts(self.categorized, self.taxonomy)

    @cached_property
    def history(self) -> DataFrame:
        return self.keep(B.purchase_history(self.categorized))

    # -- rules ------------------------------------------------------------
    @cached_property
    def pair_cells(self) -> DataFrame:
        """Item and frequent-pair counts of both levels from one co-occurrence pass."""
        p = self.params
        bounds = {
            R.CLASS: R.min_count(p.class_min_support, self.n_baskets),
            R.SUBCLASS: R.min_count(p.subclass_min_support, self.n_baskets),
        }
        return self.keep(R.cooccurrence(self.sets, bounds))

    def _rules(self, level: str, support: float, confidence: float) -> DataFrame:
        if not self.params.use_rules:
            return R.empty_rules(self.spark)
        return R.rules_from_cells(self.pair_cells, level, self.n_baskets, support, confidence)

    @cached_property
    def class_rules(self) -> DataFrame:
        p = self.params
        return self.keep(self._rules(R.CLASS, p.class_min_support, p.class_min_confidence))

    @cached_property
    def subclass_rules(self) -> DataFrame:
        p = self.params
        return self.keep(self._rules(R.SUBCLASS, p.subclass_min_support, p.subclass_min_confidence))

    @cached_property
    def _both_levels(self) -> DataFrame:
        tagged = [
            self.class_rules.select(F.lit(R.CLASS).alias("level"), *R.RULE_COLUMNS),
            self.subclass_rules.select(F.lit(R.SUBCLASS).alias("level"), *R.RULE_COLUMNS),
        ]
        return tagged[0].unionByName(tagged[1])

    @cached_property
    def rules(self) -> DataFrame:
        """Both levels in one table with ``level`` and the ``n_baskets`` they were mined on."""
        return self._both_levels.withColumn("n_baskets", self.n_baskets)

    @cached_property
    def adjacency(self) -> DataFrame:
        return R.rule_adjacency(self._both_levels)

    # -- vectors ----------------------------------------------------------
    @cached_property
    def dimension(self) -> DataFrame:
        return subclass_dimension(self.taxonomy)

    @cached_property
    def vocabulary(self) -> DataFrame:
        return V.subclass_vocabulary(self.categorized)

    @cached_property
    def counts(self) -> DataFrame:
        return V.customer_subclass_counts(self.categorized)

    @cached_property
    def shares(self) -> DataFrame:
        return V.customer_shares(self.counts)

    @cached_property
    def means(self) -> DataFrame:
        return V.mean_subclass_share(self.shares, self.n_customers)

    @cached_property
    def vectors(self) -> DataFrame:
        return self.keep(V.customer_vectors(self.shares, self.means))

    @cached_property
    def attached(self) -> DataFrame:
        return V.attach_rules(self.dimension, self.adjacency)

    @cached_property
    def active(self) -> DataFrame:
        return V.active_dimensions(self.attached, self.vocabulary)

    @cached_property
    def weights(self) -> DataFrame:
        """Sparse ``(subclass, dimension, weight)``: the product vectors per subclass."""
        return self.keep(
            V.subclass_weights(self.dimension, self.active, self.subclass_rules, self.class_rules, self.params.weights)
        )

    @cached_property
    def product_vectors(self) -> DataFrame:
        return V.product_vectors(self.taxonomy, self.weights)

    # -- scores and lists -------------------------------------------------
    @cached_property
    def subclass_scores(self) -> DataFrame:
        return S.subclass_scores(self.vectors, self.weights, self.dimension)

    @cached_property
    def cosine_scores(self) -> DataFrame:
        return S.cosine_scores(self.subclass_scores, self.taxonomy)

    @cached_property
    def grid_tasks(self) -> int:
        rows = self.customers.count() * self.taxonomy.count()
        return min(max(rows // GRID_ROWS, self.spark.sparkContext.defaultParallelism), 10_000)

    @cached_property
    def noted_scores(self) -> DataFrame:
        """The subclass scores with what each customer bought of the subclass."""
        purchases = self.history.join(self.taxonomy, "product")
        return S.subclass_scores(self.vectors, self.weights, self.dimension, purchases, self.grid_tasks)

    @cached_property
    def candidates(self) -> DataFrame:
        """All unpurchased products per customer (the full grid)."""
        return S.exclude_purchased(S.cosine_scores(self.noted_scores, self.taxonomy))

    @cached_property
    def ranked(self) -> DataFrame:
        """The candidates in order; a customer's scores meet in one task before the products are listed."""
        together = self.noted_scores.repartition(self.grid_tasks, "customer_id")
        return S.rank_products(S.exclude_purchased(S.cosine_scores(together, self.taxonomy)))

    @cached_property
    def diversified(self) -> DataFrame:
        p = self.params
        return S.diversify(self.ranked, p.subclass_cap, p.class_cap).select(
            "customer_id", "accepted_rank", "product", "subclass", "class", "score", "rank"
        )

    @cached_property
    def positives(self) -> DataFrame:
        return self.keep(S.positive_scores(self.vectors, self.weights, self.dimension))

    @cached_property
    def slots(self) -> DataFrame:
        """Taxonomy products numbered inside their subclass, read by several steps."""
        return self.keep(S.product_slots(self.taxonomy))

    @cached_property
    def fillers(self) -> DataFrame:
        return self.keep(S.filler_subclasses(self.dimension, self.weights, self.slots))

    @cached_property
    def bounded_candidates(self) -> DataFrame:
        p = self.params
        prefixes = S.purchase_prefix(self.history, self.slots)
        leading = S.leading_subclasses(self.vectors, prefixes, self.weights, self.fillers, self.slots, p.class_cap, p.list_size)
        return S.candidate_products(self.keep(leading), self.slots, self.history, p.subclass_cap)

    @cached_property
    def recommendations(self) -> DataFrame:
        """Up to ``list_size`` products per customer: ``(customer_id, rank, product, subclass, class, score)``."""
        p = self.params
        picked = S.diversify(self.bounded_candidates, p.subclass_cap, p.class_cap, p.list_size, subclass_capped=True)
        return picked.select(
            "customer_id", F.col("accepted_rank").alias("rank"), "product", "subclass", "class", "score"
        )

    @cached_property
    def customers(self) -> DataFrame:
        """Every customer with a categorized item."""
        return self.counts.select("customer_id").distinct()


@dataclass(frozen=True)
class BasketCounts:
    """What the recommender needs to know of the baskets, as counts that can be added up and taken back.

    ``history`` has ``(customer_id, product, baskets)``, ``pairs`` the baskets
    per level and pair of items ``(level, lhs, rhs, pair_count)`` with each item
    paired with itself, and ``size`` one column ``n``, the number of baskets.
    """

    history: DataFrame
    pairs: DataFrame
    size: DataFrame

    KEYS = {"history": ("baskets", ["customer_id", "product"]), "pairs": ("pair_count", ["level", "lhs", "rhs"]), "size": ("n", [])}

    @classmethod
    def of(cls, categorized: DataFrame) -> "BasketCounts":
        sets = B.distinct_basket_items(categorized)
        pairs = R.cooccurrence(sets, {R.CLASS: None, R.SUBCLASS: None})
        return cls(B.purchase_history(categorized), pairs, sets.agg(F.count("*").alias("n")))

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.KEYS}

    def plus(self, other: "BasketCounts", sign: int = 1) -> "BasketCounts":
        """Add the counts of ``other``, or take them back with ``sign`` -1; counts of zero go."""
        merged = {}
        for name, (value, keys) in self.KEYS.items():
            rows = getattr(self, name).unionByName(getattr(other, name).withColumn(value, F.col(value) * sign))
            total = rows.groupBy(*keys).agg(F.sum(value).cast("long").alias(value))
            merged[name] = total.filter(F.col(value) != 0) if keys else total
        return BasketCounts(**merged)


class CountedModel(BasketModel):
    """The recommender built from :class:`BasketCounts` instead of the baskets themselves."""

    def __init__(self, counted: BasketCounts, taxonomy: DataFrame, params: RecommenderParams = RecommenderParams()):
        super().__init__(counted.history, taxonomy, params, staged=("taxonomy",))
        self.counted = counted

    @cached_property
    def history(self) -> DataFrame:
        return self.counted.history

    @cached_property
    def pair_cells(self) -> DataFrame:
        return self.counted.pairs

    @cached_property
    def n_baskets(self) -> Column:
        return F.lit(self.counted.size.first()[0] or 0).cast("long")

    @cached_property
    def counts(self) -> DataFrame:
        bought = self.history.join(self.taxonomy.select("product", "subclass"), "product")
        return self.keep(bought.groupBy("customer_id", "subclass").agg(F.sum("baskets").alias("n")))

    @cached_property
    def vocabulary(self) -> DataFrame:
        return V.place_by_frequency(self.counts.groupBy("subclass").agg(F.sum("n").alias("frequency")))


@dataclass(frozen=True)
class FeedTables:
    """The three raw tables of the grocery domain."""

    basket_lines: DataFrame
    web_orders: DataFrame | None
    taxonomy_lines: DataFrame

    @cached_property
    def taxonomy(self) -> ValidatedTaxonomy:
        return parse_taxonomy(self.taxonomy_lines)

    @cached_property
    def baskets(self) -> DataFrame:
        """Identified baskets of both channels, one row each, with ``event_ts``."""
        return feeds.distinct_baskets(feeds.basket_rows(self.basket_lines, self.web_orders))

    def categorized(self, baskets: DataFrame | None = None, products: DataFrame | None = None) -> DataFrame:
        products = self.taxonomy.products if products is None else products
        return B.categorize_items(self.baskets if baskets is None else baskets, products)

    def model(
        self, params: RecommenderParams = RecommenderParams(), baskets: DataFrame | None = None, materialize: bool = True
    ) -> BasketModel:
        """The model over these tables; with ``materialize`` the validated taxonomy is staged first."""
        products = self.taxonomy.products
        if materialize:
            products = stage_table(products, stage_folder(products.sparkSession))
        return BasketModel(self.categorized(baskets, products), products, params, materialize, staged=("taxonomy",))
