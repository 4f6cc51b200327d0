-- One row per distinct till basket with cleaned items.
SELECT basket_id, min(customer_id) AS customer_id,
       list_filter(list_transform(str_split(min(line), ','), lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), lambda x: x <> '') AS items
FROM basket_lines
GROUP BY basket_id
