-- Clean de-duplicated baskets table of the till feed.
WITH
per_basket AS (
    SELECT basket_id, min(customer_id) AS customer_id, min(store_id) AS store_id, min(checkout_ts) AS checkout_ts,
           min(received_ts) AS received_ts, count(*) AS copies,
           list_filter(list_transform(str_split(min(line), ','), lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), lambda x: x <> '') AS items
    FROM basket_lines GROUP BY basket_id
)
SELECT basket_id, customer_id, store_id, checkout_ts, received_ts, items, copies FROM per_basket WHERE len(items) > 0
