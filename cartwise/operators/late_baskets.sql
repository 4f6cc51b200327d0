-- Late till baskets per store and UTC day.
WITH
per_basket AS (
    SELECT basket_id, min(store_id) AS store_id, min(checkout_ts) AS checkout_ts, min(received_ts) AS received_ts
    FROM basket_lines GROUP BY basket_id
)
SELECT store_id, CAST(timezone('UTC', checkout_ts) AS DATE) AS day, count(*) AS baskets,
       count(*) FILTER (WHERE epoch_us(received_ts) - epoch_us(checkout_ts) > 3600000000) AS late,
       CAST(floor(max(epoch_us(received_ts) - epoch_us(checkout_ts)) / 1000000) AS BIGINT) AS max_delay_s
FROM per_basket GROUP BY 1, 2
