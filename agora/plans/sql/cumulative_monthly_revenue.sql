-- Paid value per purchase month of current orders and its running total.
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
o AS (SELECT order_id, CAST(date_trunc('month', CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END) AS DATE) AS order_month FROM cur),
p AS (SELECT order_id, sum(CAST(payment_value AS DECIMAL(12,2))) AS paid
      FROM (SELECT DISTINCT ON (order_id, payment_sequential) * FROM order_payments) GROUP BY order_id),
m AS (SELECT order_month, CAST(coalesce(sum(p.paid), 0) AS DECIMAL(22,2)) AS revenue
      FROM o LEFT JOIN p ON p.order_id = o.order_id WHERE order_month IS NOT NULL GROUP BY 1)
SELECT order_month, revenue, CAST(sum(revenue) OVER (ORDER BY order_month) AS DECIMAL(22,2)) AS cumulative_revenue FROM m
