-- Child rows whose order or account is missing from its parent table.
SELECT 'order_items' AS child_table, count(*)::BIGINT AS orphan_rows, count(DISTINCT order_id)::BIGINT AS orphan_ids FROM order_items x WHERE NOT EXISTS (SELECT 1 FROM shop_orders y WHERE y.order_id = x.order_id)
UNION ALL SELECT 'order_payments' AS child_table, count(*)::BIGINT AS orphan_rows, count(DISTINCT order_id)::BIGINT AS orphan_ids FROM order_payments x WHERE NOT EXISTS (SELECT 1 FROM shop_orders y WHERE y.order_id = x.order_id)
UNION ALL SELECT 'order_reviews' AS child_table, count(*)::BIGINT AS orphan_rows, count(DISTINCT order_id)::BIGINT AS orphan_ids FROM order_reviews x WHERE NOT EXISTS (SELECT 1 FROM shop_orders y WHERE y.order_id = x.order_id)
UNION ALL SELECT 'shop_orders' AS child_table, count(*)::BIGINT AS orphan_rows, count(DISTINCT customer_id)::BIGINT AS orphan_ids FROM shop_orders x WHERE NOT EXISTS (SELECT 1 FROM shop_customers y WHERE y.customer_id = x.customer_id)
