-- Distinct orders per seller.
SELECT seller_id, count(DISTINCT order_id)::BIGINT AS order_count FROM order_items GROUP BY seller_id
