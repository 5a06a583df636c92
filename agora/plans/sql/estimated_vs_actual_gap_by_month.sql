-- Current delivered orders with valid times: per purchase month, mean whole days from estimate to delivery.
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
t AS (
  SELECT CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS b, CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS a, CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS e
  FROM cur WHERE order_status = 'delivered'
), g AS (
  SELECT CAST(date_trunc('month', b) AS DATE) AS order_month, count(*)::BIGINT AS order_count,
         sum(date_sub('day', e, a))::HUGEINT AS s, count(*) FILTER (WHERE a > e)::BIGINT AS late_count
  FROM t WHERE b IS NOT NULL AND a IS NOT NULL AND e IS NOT NULL GROUP BY 1
)
SELECT order_month, order_count,
  CAST(CAST(sign(s) * ((200 * abs(s) + order_count) // (2 * order_count)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS avg_gap_days,
  late_count
FROM g
