-- One case per low review and known order, with its least score and whether the order was late.
SELECT r.review_id, r.order_id, min(r.review_score) AS lowest_score,
  bool_or(coalesce(o.order_status = 'delivered' AND o.order_delivered_customer_date <> '' AND o.order_estimated_delivery_date <> ''
          AND o.order_delivered_customer_date > o.order_estimated_delivery_date, false)) AS is_late
FROM order_reviews r JOIN shop_orders o ON o.order_id = r.order_id
WHERE r.review_score <= 2 GROUP BY r.review_id, r.order_id
