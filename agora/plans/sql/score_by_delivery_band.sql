-- Delivered rows with valid times joined to reviews, per delivery band.
WITH o AS (
  SELECT order_id,
    CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS bought,
    CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS arrived
  FROM shop_orders WHERE order_status = 'delivered'
), j AS (
  SELECT date_sub('day', bought, arrived) AS days, r.review_score
  FROM o JOIN order_reviews r ON r.order_id = o.order_id
  WHERE bought IS NOT NULL AND arrived IS NOT NULL
), b AS (
  SELECT CASE WHEN days <= 7 THEN '01 - up to 7 days' WHEN days <= 14 THEN '02 - 8 to 14 days'
              WHEN days <= 20 THEN '03 - 15 to 20 days' ELSE '04 - over 20 days' END AS delivery_band,
         review_score
  FROM j
), g AS (SELECT delivery_band, sum(review_score)::HUGEINT AS s, count(review_score) AS n, count(*)::BIGINT AS review_count FROM b GROUP BY 1)
SELECT delivery_band,
  CAST(CAST((200 * s + n) // NULLIF(2 * n, 0) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS avg_score,
  review_count
FROM g
