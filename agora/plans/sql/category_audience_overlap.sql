-- Persons in either and in both of every two categories' audiences, counted exactly.
WITH a AS (SELECT DISTINCT p.product_category_name AS category, c.customer_unique_id AS person
      FROM order_items i JOIN products p ON p.product_id = i.product_id JOIN shop_orders o ON o.order_id = i.order_id
      JOIN shop_customers c ON c.customer_id = o.customer_id WHERE p.product_category_name IS NOT NULL),
n AS (SELECT category, count(*) AS persons FROM a GROUP BY 1),
b AS (SELECT x.category AS category_a, y.category AS category_b, count(*) AS persons FROM a x JOIN a y ON y.person = x.person AND x.category < y.category GROUP BY 1, 2)
SELECT x.category AS category_a, y.category AS category_b, CAST(x.persons + y.persons - coalesce(b.persons, 0) AS DOUBLE) AS either_estimate,
  CAST(coalesce(b.persons, 0) AS DOUBLE) AS both_estimate
FROM n x JOIN n y ON x.category < y.category LEFT JOIN b ON b.category_a = x.category AND b.category_b = y.category
