-- Every till basket with its customer or a hashed pseudo-customer.
WITH per_basket AS (SELECT basket_id, min(customer_id) AS customer_id FROM basket_lines GROUP BY basket_id)
SELECT basket_id,
       CASE WHEN customer_id IS NULL
            THEN CAST(('0x' || substr(md5('0:' || CAST(basket_id AS VARCHAR)), 1, 8))::UBIGINT % 1000 AS BIGINT)
            ELSE customer_id END AS customer_id,
       customer_id IS NULL AS pseudo
FROM per_basket
