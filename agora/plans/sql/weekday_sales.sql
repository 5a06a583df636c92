-- Order rows with a valid purchase time joined to payments, per weekday.
WITH o AS (
  SELECT order_id,
    CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM shop_orders
)
SELECT rpad(dayname(ts), 9, ' ') AS weekday_name, CAST(dayofweek(ts) AS INTEGER) AS weekday_number,
       count(*)::BIGINT AS payment_count, CAST(sum(CAST(p.payment_value AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS revenue
FROM o JOIN order_payments p ON p.order_id = o.order_id
WHERE ts IS NOT NULL
GROUP BY 1, 2
