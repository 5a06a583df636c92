-- Distinct lines per product weight band with mean freight and price.
WITH l AS (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items),
j AS (
  SELECT CASE WHEN pr.product_weight_g < 500 THEN '0-499 g' WHEN pr.product_weight_g < 2000 THEN '500-1999 g'
              WHEN pr.product_weight_g < 10000 THEN '2000-9999 g' ELSE '10000+ g' END AS weight_band,
         CAST(l.freight_value AS DECIMAL(12,2)) AS f, CAST(l.price AS DECIMAL(12,2)) AS p
  FROM l JOIN products pr ON pr.product_id = l.product_id WHERE pr.product_weight_g IS NOT NULL
), g AS (SELECT weight_band, count(*)::BIGINT AS line_count, CAST(sum(f) * 100 AS HUGEINT) AS fc, CAST(sum(p) * 100 AS HUGEINT) AS pc FROM j GROUP BY 1)
SELECT weight_band, line_count,
  CAST(CAST((2 * fc + line_count) // (2 * line_count) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS avg_freight,
  CAST(CAST((2 * pc + line_count) // (2 * line_count) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS avg_price
FROM g
