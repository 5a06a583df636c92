-- Delivered order rows, always one row.
SELECT count(*) FILTER (WHERE order_status = 'delivered')::BIGINT AS delivered_count FROM shop_orders
