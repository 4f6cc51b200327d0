-- Purchased taxonomy subclasses with position and rule lists.
WITH
tax_parts AS (
    SELECT line_no, str_split(line, ',') AS parts FROM taxonomy_lines
),
tax_fields AS (
    SELECT line_no, regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS product,
           CASE WHEN len(parts) >= 2 THEN regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS path
    FROM tax_parts
),
tax_segs AS (
    SELECT line_no, product, path,
           list_transform(str_split(coalesce(path, ''), '/'), lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS segs
    FROM tax_fields
),
tax_levels AS (
    SELECT line_no, product, path,
           CASE WHEN len(segs) >= 2 THEN segs ELSE list_resize(segs, 2, '') END AS categories
    FROM tax_segs
),
tax_classes AS (
    SELECT line_no, product, path, categories, categories[1] AS class, categories[2] AS subclass FROM tax_levels
),
classified AS (
    SELECT DISTINCT product, class, subclass FROM tax_classes
    WHERE product <> '' AND class NOT IN ('', '?') AND subclass NOT IN ('', '?')
),
repeated AS (SELECT product FROM classified GROUP BY product HAVING count(*) > 1),
single AS (SELECT * FROM classified WHERE product NOT IN (SELECT product FROM repeated)),
split_subclasses AS (SELECT subclass FROM single GROUP BY subclass HAVING count(DISTINCT class) > 1),
taxonomy AS (
    SELECT product, subclass, class FROM single WHERE subclass NOT IN (SELECT subclass FROM split_subclasses)
),
till AS (
    SELECT DISTINCT ON (basket_id) basket_id, customer_id, 'store' AS channel, checkout_ts AS event_ts,
           list_filter(list_transform(str_split(line, ','), lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), lambda x: x <> '') AS items
    FROM basket_lines WHERE customer_id IS NOT NULL
),
web AS (
    SELECT DISTINCT ON (order_id) order_id AS basket_id, customer_id, 'web' AS channel, placed_ts AS event_ts,
           list_filter(list_transform(groceries, lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), lambda x: x <> '') AS items
    FROM web_orders WHERE status <> 'cancelled'
),
baskets AS (SELECT * FROM till UNION ALL SELECT * FROM web),
basket_items AS (SELECT DISTINCT basket_id, customer_id, channel, unnest(items) AS product FROM baskets),
cat AS (
    SELECT b.basket_id, b.customer_id, b.channel, b.product, t.subclass, t.class
    FROM basket_items b JOIN taxonomy t USING (product)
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
    UNION ALL SELECT 'subclass', CAST(0.01 AS DOUBLE), CAST(0.4 AS DOUBLE)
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
vocab AS (
    SELECT subclass, CAST(row_number() OVER (ORDER BY count(*) DESC, subclass) - 1 AS INTEGER) AS position FROM cat GROUP BY subclass
),
adjacency AS (SELECT level, lhs, list_sort(list_distinct(list(rhs))) AS rhs FROM rules GROUP BY level, lhs),
attached AS (
    SELECT s.subclass, s.class, a.rhs AS subclass_rhs, b.rhs AS class_rhs
    FROM subclasses s
    LEFT JOIN adjacency a ON a.level = 'subclass' AND a.lhs = s.subclass
    LEFT JOIN adjacency b ON b.level = 'class' AND b.lhs = s.class
)
SELECT v.position, a.subclass, a.class, a.subclass_rhs, a.class_rhs FROM attached a JOIN vocab v USING (subclass)
