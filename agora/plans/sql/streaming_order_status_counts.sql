-- Final state of the running status count: order rows per stored status.
SELECT order_status AS status, count(*)::BIGINT AS order_count FROM shop_orders GROUP BY order_status
