-- Line rows and exact mean price per seller.
WITH g AS (SELECT seller_id, count(*)::BIGINT AS item_count, CAST(sum(CAST(price AS DECIMAL(12,2))) * 100 AS HUGEINT) AS pc FROM order_items GROUP BY seller_id)
SELECT seller_id, item_count, CAST(CAST((2 * pc + item_count) // NULLIF(2 * item_count, 0) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS avg_price FROM g
