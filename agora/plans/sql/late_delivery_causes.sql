-- The stage that delayed each late order most, against the median of punctual orders in the buyer's state.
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
t AS (SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN epoch(try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) END AS p,
       CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN epoch(try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S')) END AS a,
       CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN epoch(try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S')) END AS h,
       CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN epoch(try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S')) END AS d,
       CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN epoch(try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S')) END AS e
      FROM cur WHERE order_status = 'delivered'),
o AS (SELECT order_id, customer_state, d > e AS late, a - p AS approval, h - a AS handling, d - h AS transport
      FROM t JOIN (SELECT DISTINCT ON (customer_id) * FROM shop_customers) c USING (customer_id)
      WHERE p + a + h + d + e IS NOT NULL),
x AS (SELECT order_id, customer_state,
        approval - coalesce((SELECT median(approval) FROM o u WHERE NOT late AND u.customer_state IS NOT DISTINCT FROM o.customer_state), (SELECT median(approval) FROM o WHERE NOT late)) AS approval,
        handling - coalesce((SELECT median(handling) FROM o u WHERE NOT late AND u.customer_state IS NOT DISTINCT FROM o.customer_state), (SELECT median(handling) FROM o WHERE NOT late)) AS handling,
        transport - coalesce((SELECT median(transport) FROM o u WHERE NOT late AND u.customer_state IS NOT DISTINCT FROM o.customer_state), (SELECT median(transport) FROM o WHERE NOT late)) AS transport
      FROM o WHERE late)
SELECT order_id, customer_state,
  CASE WHEN greatest(approval, handling, transport) <= 0 THEN 'none'
       WHEN approval >= greatest(handling, transport) THEN 'approval'
       WHEN handling >= transport THEN 'handling'
       WHEN transport IS NOT NULL THEN 'transport' END AS cause,
  greatest(approval, handling, transport) / 3600 AS excess_hours
FROM x
