-- Persons with two or more orders, each in the latest version that has a valid purchase: first two purchase times and days between.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY CASE lower(trim(order_status)) WHEN 'created' THEN 1 WHEN 'approved' THEN 2 WHEN 'invoiced' THEN 3
                 WHEN 'processing' THEN 4 WHEN 'shipped' THEN 5 WHEN 'delivered' THEN 6 WHEN 'canceled' THEN 7
                 WHEN 'unavailable' THEN 7 ELSE 0 END DESC,
               order_delivered_customer_date DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST,
               order_approved_at DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST,
               order_estimated_delivery_date DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST) AS rn
    FROM shop_orders
    WHERE CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END IS NOT NULL) WHERE rn = 1),
c AS (SELECT DISTINCT ON (customer_id) * FROM shop_customers),
j AS (SELECT c.customer_unique_id, o.order_id, CASE WHEN regexp_full_match(o.order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS t FROM cur o JOIN c ON c.customer_id = o.customer_id),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY t, order_id) AS k,
             count(*) OVER (PARTITION BY customer_unique_id) AS n FROM j WHERE t IS NOT NULL)
SELECT customer_unique_id, max(t) FILTER (WHERE k = 1) AS first_purchase, max(t) FILTER (WHERE k = 2) AS second_purchase,
  CAST(date_sub('day', max(t) FILTER (WHERE k = 1), max(t) FILTER (WHERE k = 2)) AS INTEGER) AS days_to_second,
  max(n)::BIGINT AS order_count
FROM r WHERE n >= 2 GROUP BY customer_unique_id
