-- Delivered rows with valid purchase and delivery times, per customer state; mean whole days.
WITH o AS (
  SELECT customer_id,
    CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS bought,
    CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS arrived
  FROM shop_orders WHERE order_status = 'delivered'
), j AS (
  SELECT c.customer_state AS state, date_sub('day', bought, arrived) AS days
  FROM o JOIN shop_customers c ON o.customer_id = c.customer_id
  WHERE bought IS NOT NULL AND arrived IS NOT NULL
), g AS (SELECT state, sum(days)::HUGEINT AS s, count(*)::BIGINT AS order_count FROM j GROUP BY state)
SELECT state,
  CAST(CAST(sign(s) * ((20 * abs(s) + order_count) // (2 * order_count)) AS DECIMAL(20,0)) * 0.1 AS DECIMAL(22,1)) AS avg_delivery_days,
  order_count
FROM g
