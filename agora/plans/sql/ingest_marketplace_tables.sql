-- Per extract: rows read, exact repeats dropped, rows written and rows quarantined by the checks.
SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders)::BIGINT AS rows_read,
  ((SELECT count(*) FROM shop_orders) - count(*))::BIGINT AS duplicates_dropped,
  count(*) FILTER (WHERE NOT (order_id IS NULL OR (order_purchase_timestamp IS NOT NULL AND order_purchase_timestamp <> '' AND CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END IS NULL) OR (order_approved_at IS NOT NULL AND order_approved_at <> '' AND CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END IS NULL) OR (order_delivered_carrier_date IS NOT NULL AND order_delivered_carrier_date <> '' AND CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END IS NULL) OR (order_delivered_customer_date IS NOT NULL AND order_delivered_customer_date <> '' AND CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END IS NULL) OR (order_estimated_delivery_date IS NOT NULL AND order_estimated_delivery_date <> '' AND CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END IS NULL)))::BIGINT AS rows_written,
  count(*) FILTER (WHERE order_id IS NULL OR (order_purchase_timestamp IS NOT NULL AND order_purchase_timestamp <> '' AND CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END IS NULL) OR (order_approved_at IS NOT NULL AND order_approved_at <> '' AND CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END IS NULL) OR (order_delivered_carrier_date IS NOT NULL AND order_delivered_carrier_date <> '' AND CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END IS NULL) OR (order_delivered_customer_date IS NOT NULL AND order_delivered_customer_date <> '' AND CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END IS NULL) OR (order_estimated_delivery_date IS NOT NULL AND order_estimated_delivery_date <> '' AND CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END IS NULL))::BIGINT AS rows_quarantined
FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL
SELECT 'shop_customers' AS table_name, (SELECT count(*) FROM shop_customers)::BIGINT AS rows_read,
  ((SELECT count(*) FROM shop_customers) - count(*))::BIGINT AS duplicates_dropped,
  count(*) FILTER (WHERE NOT (customer_id IS NULL))::BIGINT AS rows_written,
  count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS rows_quarantined
FROM (SELECT DISTINCT * FROM shop_customers)
UNION ALL
SELECT 'order_items' AS table_name, (SELECT count(*) FROM order_items)::BIGINT AS rows_read,
  ((SELECT count(*) FROM order_items) - count(*))::BIGINT AS duplicates_dropped,
  count(*) FILTER (WHERE NOT (order_id IS NULL OR (shipping_limit_date IS NOT NULL AND shipping_limit_date <> '' AND CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END IS NULL)))::BIGINT AS rows_written,
  count(*) FILTER (WHERE order_id IS NULL OR (shipping_limit_date IS NOT NULL AND shipping_limit_date <> '' AND CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END IS NULL))::BIGINT AS rows_quarantined
FROM (SELECT DISTINCT * FROM order_items)
UNION ALL
SELECT 'order_payments' AS table_name, (SELECT count(*) FROM order_payments)::BIGINT AS rows_read,
  ((SELECT count(*) FROM order_payments) - count(*))::BIGINT AS duplicates_dropped,
  count(*) FILTER (WHERE NOT (order_id IS NULL))::BIGINT AS rows_written,
  count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS rows_quarantined
FROM (SELECT DISTINCT * FROM order_payments)
UNION ALL
SELECT 'order_reviews' AS table_name, (SELECT count(*) FROM order_reviews)::BIGINT AS rows_read,
  ((SELECT count(*) FROM order_reviews) - count(*))::BIGINT AS duplicates_dropped,
  count(*) FILTER (WHERE NOT (review_id IS NULL OR (review_creation_date IS NOT NULL AND review_creation_date <> '' AND CASE WHEN regexp_full_match(review_creation_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END IS NULL) OR (review_answer_timestamp IS NOT NULL AND review_answer_timestamp <> '' AND CASE WHEN regexp_full_match(review_answer_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') END IS NULL) OR coalesce(review_score NOT BETWEEN 1 AND 5, false)))::BIGINT AS rows_written,
  count(*) FILTER (WHERE review_id IS NULL OR (review_creation_date IS NOT NULL AND review_creation_date <> '' AND CASE WHEN regexp_full_match(review_creation_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END IS NULL) OR (review_answer_timestamp IS NOT NULL AND review_answer_timestamp <> '' AND CASE WHEN regexp_full_match(review_answer_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') END IS NULL) OR coalesce(review_score NOT BETWEEN 1 AND 5, false))::BIGINT AS rows_quarantined
FROM (SELECT DISTINCT * FROM order_reviews)
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM products)::BIGINT AS rows_read,
  ((SELECT count(*) FROM products) - count(*))::BIGINT AS duplicates_dropped,
  count(*) FILTER (WHERE NOT (product_id IS NULL))::BIGINT AS rows_written,
  count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS rows_quarantined
FROM (SELECT DISTINCT * FROM products)
UNION ALL
SELECT 'sellers' AS table_name, (SELECT count(*) FROM sellers)::BIGINT AS rows_read,
  ((SELECT count(*) FROM sellers) - count(*))::BIGINT AS duplicates_dropped,
  count(*) FILTER (WHERE NOT (seller_id IS NULL))::BIGINT AS rows_written,
  count(*) FILTER (WHERE seller_id IS NULL)::BIGINT AS rows_quarantined
FROM (SELECT DISTINCT * FROM sellers)
UNION ALL
SELECT 'category_translation' AS table_name, (SELECT count(*) FROM category_translation)::BIGINT AS rows_read,
  ((SELECT count(*) FROM category_translation) - count(*))::BIGINT AS duplicates_dropped,
  count(*) FILTER (WHERE NOT (product_category_name IS NULL))::BIGINT AS rows_written,
  count(*) FILTER (WHERE product_category_name IS NULL)::BIGINT AS rows_quarantined
FROM (SELECT DISTINCT * FROM category_translation)
