-- Lines, products, payments and delivered order rows joined as given; top ten categories by revenue.
WITH j AS (
  SELECT pr.product_category_name AS category, i.order_id,
         CAST(i.price AS DECIMAL(12,2)) AS price, CAST(p.payment_value AS DECIMAL(12,2)) AS v
  FROM order_items i
  JOIN products pr ON i.product_id = pr.product_id
  JOIN order_payments p ON p.order_id = i.order_id
  JOIN shop_orders o ON o.order_id = i.order_id
  WHERE o.order_status = 'delivered' AND pr.product_category_name IS NOT NULL
), g AS (
  SELECT category, count(DISTINCT order_id)::BIGINT AS order_count, CAST(sum(v) AS DECIMAL(22,2)) AS revenue,
         sum(price) AS ps, count(price) AS pn
  FROM j GROUP BY category
)
SELECT category, order_count, revenue,
  CAST(CAST((2 * CAST(ps * 100 AS HUGEINT) + pn) // (2 * pn) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS avg_item_price
FROM g ORDER BY revenue DESC NULLS FIRST, category ASC LIMIT 10
