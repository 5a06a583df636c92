-- Late order rows per status by text comparison.
SELECT order_status AS status, count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date)::BIGINT AS late_count
FROM shop_orders GROUP BY order_status
