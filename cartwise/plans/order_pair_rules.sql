-- Pair rules of the order tables read as baskets of parts.
WITH
taxonomy AS (
    SELECT p_partkey AS product, p_name AS subclass, str_split(p_name, ' ')[2] AS class FROM part
    WHERE p_name IS NOT NULL AND len(str_split(p_name, ' ')) >= 2
),
cat AS (
    SELECT DISTINCT l.l_orderkey AS basket_id, o.o_custkey AS customer_id, l.l_partkey AS product, t.subclass, t.class
    FROM lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey JOIN taxonomy t ON t.product = l.l_partkey
    WHERE o.o_custkey IS NOT NULL
),
pop AS (
    SELECT count(DISTINCT basket_id)::DOUBLE AS n, count(DISTINCT customer_id)::DOUBLE AS u FROM cat
),
level_items AS (
    SELECT DISTINCT 'subclass' AS level, basket_id, subclass AS item FROM cat
    UNION ALL
    SELECT DISTINCT 'class' AS level, basket_id, class AS item FROM cat
),
item_counts AS (SELECT level, item, count(*) AS cnt FROM level_items GROUP BY level, item),
pair_counts AS (
    SELECT a.level, a.item AS lhs, b.item AS rhs, count(*) AS pair_count
    FROM level_items a JOIN level_items b ON a.level = b.level AND a.basket_id = b.basket_id AND a.item <> b.item
    GROUP BY a.level, a.item, b.item
),
thresholds AS (
    SELECT 'class' AS level, CAST(0.01 AS DOUBLE) AS min_support, CAST(0.4 AS DOUBLE) AS min_confidence
    UNION ALL SELECT 'subclass', CAST(0.004 AS DOUBLE), CAST(0.07 AS DOUBLE)
),
rules AS (
    SELECT p.level, p.lhs, p.rhs, p.pair_count, l.cnt AS lhs_count,
           p.pair_count / pop.n AS support,
           CAST(p.pair_count AS DOUBLE) / l.cnt AS confidence,
           (CAST(p.pair_count AS DOUBLE) / l.cnt) / (r.cnt / pop.n) AS lift,
           CAST(pop.n AS BIGINT) AS n_baskets
    FROM pair_counts p
    JOIN item_counts l ON l.level = p.level AND l.item = p.lhs
    JOIN item_counts r ON r.level = p.level AND r.item = p.rhs
    JOIN thresholds t ON t.level = p.level, pop
    WHERE p.pair_count >= ceil(t.min_support * pop.n) AND CAST(p.pair_count AS DOUBLE) / l.cnt >= t.min_confidence
)
SELECT level, lhs, rhs, pair_count, lhs_count, support, confidence, lift, n_baskets FROM rules
