-- Distinct customers per purchased subclass (exact).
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
)
SELECT subclass, count(DISTINCT customer_id) AS customers FROM cat GROUP BY subclass
