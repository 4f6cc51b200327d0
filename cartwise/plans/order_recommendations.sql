-- Recommendations over the order tables read as baskets of parts.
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
),
counts AS (SELECT customer_id, subclass, count(*) AS n FROM cat GROUP BY customer_id, subclass),
shares AS (SELECT customer_id, subclass, n / sum(n) OVER (PARTITION BY customer_id) AS share FROM counts),
means AS (SELECT subclass, sum(share) / (SELECT u FROM pop) AS mean_share FROM shares GROUP BY subclass),
x AS (
    SELECT s.customer_id, s.subclass AS dim, s.share / m.mean_share AS value FROM shares s JOIN means m USING (subclass)
),
dims AS (
    SELECT DISTINCT d.subclass AS dim, t.class AS dim_class
    FROM (SELECT DISTINCT subclass FROM cat) d JOIN (SELECT DISTINCT subclass, class FROM taxonomy) t USING (subclass)
),
subclasses AS (SELECT DISTINCT subclass, class FROM taxonomy),
w AS (
    SELECT s.subclass, d.dim,
           CASE WHEN d.dim = s.subclass THEN 1.0 WHEN d.dim_class = s.class THEN 0.5 WHEN EXISTS (SELECT 1 FROM rules r WHERE r.level = 'subclass' AND r.lhs = d.dim AND r.rhs = s.subclass) THEN 1.0 WHEN EXISTS (SELECT 1 FROM rules r WHERE r.level = 'class' AND r.lhs = d.dim_class AND r.rhs = s.class) THEN 0.25 ELSE 0.0 END AS weight
    FROM subclasses s CROSS JOIN dims d
),
w_norm AS (SELECT subclass, sqrt(sum(weight * weight)) AS norm FROM w GROUP BY subclass),
x_norm AS (SELECT customer_id, sqrt(sum(value * value)) AS norm FROM x GROUP BY customer_id),
dots AS (SELECT x.customer_id, w.subclass, sum(x.value * w.weight) AS dot FROM x JOIN w ON w.dim = x.dim GROUP BY x.customer_id, w.subclass),
sub_scores AS (
    SELECT c.customer_id, s.subclass, s.class,
           CASE WHEN wn.norm IS NULL OR wn.norm = 0 THEN NULL ELSE coalesce(d.dot, 0.0) / (c.norm * wn.norm) END AS score
    FROM x_norm c CROSS JOIN subclasses s
    LEFT JOIN w_norm wn ON wn.subclass = s.subclass
    LEFT JOIN dots d ON d.customer_id = c.customer_id AND d.subclass = s.subclass
),
grid AS (
    SELECT s.customer_id, t.product, t.subclass, t.class, s.score FROM sub_scores s JOIN taxonomy t USING (subclass)
),
candidates AS (
    SELECT g.* FROM grid g
    WHERE NOT EXISTS (SELECT 1 FROM cat h WHERE h.customer_id = g.customer_id AND h.product = g.product)
),
ranked_all AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 9) DESC NULLS LAST, product) AS full_rank
    FROM candidates
),
by_subclass AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, subclass ORDER BY round(score, 9) DESC NULLS LAST, product) AS rs
    FROM ranked_all
),
by_class AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, class ORDER BY round(score, 9) DESC NULLS LAST, product) AS rc
    FROM by_subclass WHERE rs <= 1
),
accepted AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 9) DESC NULLS LAST, product) AS accepted_rank
    FROM by_class WHERE rc <= 2
),
recs AS (
    SELECT customer_id, CAST(accepted_rank AS INTEGER) AS rank, product, subclass, class, score
    FROM accepted WHERE accepted_rank <= 10
)
SELECT customer_id, rank, product, subclass, class, score FROM recs
