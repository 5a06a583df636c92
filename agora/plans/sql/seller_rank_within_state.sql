-- Sellers ranked by item value of distinct lines within their state.
WITH l AS (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items),
v AS (SELECT l.seller_id, se.seller_state, CAST(sum(CAST(l.price AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS items_value
      FROM l JOIN sellers se ON se.seller_id = l.seller_id GROUP BY 1, 2)
SELECT seller_id, seller_state, items_value,
  CAST(rank() OVER (PARTITION BY seller_state ORDER BY items_value DESC NULLS LAST) AS INTEGER) AS state_rank
FROM v
