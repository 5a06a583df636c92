-- Lines, orders and item value for all combinations of category, customer state and month, with subtotals.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY CASE lower(trim(order_status)) WHEN 'created' THEN 1 WHEN 'approved' THEN 2 WHEN 'invoiced' THEN 3
                 WHEN 'processing' THEN 4 WHEN 'shipped' THEN 5 WHEN 'delivered' THEN 6 WHEN 'canceled' THEN 7
                 WHEN 'unavailable' THEN 7 ELSE 0 END DESC,
               order_delivered_customer_date DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST,
               order_approved_at DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST,
               order_estimated_delivery_date DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST) AS rn
    FROM shop_orders) WHERE rn = 1),
l AS (SELECT p.product_category_name AS category, c.customer_state, CAST(date_trunc('month', o.t) AS DATE) AS order_month, i.order_id, CAST(i.price AS DECIMAL(12,2)) AS price
      FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items) i JOIN products p ON p.product_id = i.product_id
      JOIN (SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS t FROM cur) o ON o.order_id = i.order_id
      JOIN (SELECT DISTINCT ON (customer_id) * FROM shop_customers) c ON c.customer_id = o.customer_id WHERE o.t IS NOT NULL)
SELECT category, customer_state, order_month, grouping(category) = 1 AS all_categories, grouping(customer_state) = 1 AS all_states, grouping(order_month) = 1 AS all_months,
  count(*) AS line_count, count(DISTINCT order_id) AS order_count, CAST(sum(price) AS DECIMAL(22,2)) AS items_value
FROM l GROUP BY CUBE (category, customer_state, order_month) HAVING count(*) > 0
