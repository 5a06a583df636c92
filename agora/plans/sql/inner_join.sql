-- Order rows joined to account rows on customer_id.
SELECT o.customer_id, o.order_id, c.customer_state FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
