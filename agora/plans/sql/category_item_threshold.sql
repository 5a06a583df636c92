-- Categories with at least 50 joined line rows.
SELECT pr.product_category_name AS category, count(*)::BIGINT AS item_count, count(DISTINCT i.product_id)::BIGINT AS product_count
FROM order_items i JOIN products pr ON pr.product_id = i.product_id
WHERE pr.product_category_name IS NOT NULL
GROUP BY 1 HAVING count(*) >= 50
