-- Orders per calendar day against the median of the same weekday in the eight weeks before.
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
o AS (SELECT CAST(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS DATE) AS d FROM cur),
days AS (SELECT CAST(unnest(generate_series(min(d)::TIMESTAMP, max(d)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS order_day FROM o),
n AS (SELECT order_day, count(o.d) AS order_count FROM days LEFT JOIN o ON o.d = order_day GROUP BY order_day),
e AS (SELECT a.order_day, a.order_count, CASE WHEN count(b.order_day) = 8 THEN median(b.order_count) END AS expected
      FROM n a LEFT JOIN n b ON a.order_day - b.order_day BETWEEN 1 AND 56 AND (a.order_day - b.order_day) % 7 = 0
      GROUP BY a.order_day, a.order_count)
SELECT order_day, order_count, CAST(expected AS DECIMAL(22,2)) AS expected_orders,
  order_count > 2 * expected OR order_count < expected / 2 AS is_unusual
FROM e
