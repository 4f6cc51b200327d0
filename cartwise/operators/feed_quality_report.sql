-- Daily validation report of the till feed.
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
)
, per_basket AS (
    SELECT basket_id, count(*) AS copies, min(customer_id) AS customer_id, min(checkout_ts) AS checkout_ts,
           min(received_ts) AS received_ts, min(line) AS line
    FROM basket_lines GROUP BY basket_id
),
parsed AS (
    SELECT *, CAST(timezone('UTC', checkout_ts) AS DATE) AS day,
           list_filter(list_transform(str_split(line, ','), lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), lambda x: x <> '') AS items
    FROM per_basket
),
unknown AS (
    SELECT day, count(*) AS unknown_items FROM (SELECT day, unnest(items) AS item FROM parsed)
    WHERE item NOT IN (SELECT product FROM taxonomy) GROUP BY day
)
SELECT p.day, sum(copies) AS rows, count(*) AS baskets, count(*) FILTER (WHERE copies > 1) AS redelivered,
       count(*) FILTER (WHERE customer_id IS NULL) AS anonymous, count(*) FILTER (WHERE len(items) = 0) AS empty,
       sum(len(items)) AS items, coalesce(max(u.unknown_items), 0) AS unknown_items,
       count(*) FILTER (WHERE epoch_us(received_ts) - epoch_us(checkout_ts) > 3600000000) AS late
FROM parsed p LEFT JOIN unknown u USING (day) GROUP BY p.day
