-- Review rows per score and their share of all rows.
WITH g AS (SELECT review_score, count(*)::BIGINT AS review_count FROM order_reviews GROUP BY review_score),
t AS (SELECT *, sum(review_count) OVER () AS total FROM g)
SELECT review_score, review_count,
  CAST(CAST((20000 * review_count::HUGEINT + total) // (2 * total) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS review_pct
FROM t
