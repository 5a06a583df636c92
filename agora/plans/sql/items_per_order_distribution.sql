-- Orders per number of line rows.
SELECT line_count, count(*)::BIGINT AS order_count
FROM (SELECT order_id, count(*)::BIGINT AS line_count FROM order_items GROUP BY order_id) GROUP BY line_count
