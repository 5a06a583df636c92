-- Ten products with the largest summed line price.
WITH g AS (
  SELECT product_id, CAST(sum(CAST(price AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS total_price, count(*)::BIGINT AS line_count
  FROM order_items GROUP BY product_id
)
SELECT CAST(row_number() OVER (ORDER BY total_price DESC NULLS LAST, product_id) AS INTEGER) AS rank_no, product_id, total_price, line_count
FROM g ORDER BY total_price DESC NULLS LAST, product_id LIMIT 10
