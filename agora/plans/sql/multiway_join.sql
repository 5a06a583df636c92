-- Joined rows of lines, products, payments and delivered orders per category, and distinct orders.
SELECT p.product_category_name AS category, count(*)::BIGINT AS joined_rows, count(DISTINCT i.order_id)::BIGINT AS order_count
FROM order_items i
JOIN products p ON i.product_id = p.product_id
JOIN order_payments y ON i.order_id = y.order_id
JOIN shop_orders o ON i.order_id = o.order_id
WHERE o.order_status = 'delivered'
GROUP BY p.product_category_name
