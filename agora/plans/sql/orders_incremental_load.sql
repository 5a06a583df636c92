-- The curated orders table after loading: each distinct order row once.
SELECT DISTINCT * FROM shop_orders
