-- Monthly first-purchase cohorts and the share of members active in each later month.
WITH a AS (
  SELECT DISTINCT c.customer_unique_id, CAST(date_trunc('month', CASE WHEN regexp_full_match(o.order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END) AS DATE) AS m
  FROM shop_orders o JOIN shop_customers c ON c.customer_id = o.customer_id
), a2 AS (SELECT * FROM a WHERE m IS NOT NULL),
f AS (SELECT customer_unique_id, min(m) AS cohort_month FROM a2 GROUP BY 1),
g AS (SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, a2.m) AS INTEGER) AS month_offset, count(*)::BIGINT AS active_persons
      FROM a2 JOIN f USING (customer_unique_id) GROUP BY 1, 2),
s AS (SELECT cohort_month, active_persons AS cohort_size FROM g WHERE month_offset = 0)
SELECT g.cohort_month, g.month_offset, s.cohort_size, g.active_persons,
  CAST(CAST((2 * 10000 * g.active_persons::HUGEINT + s.cohort_size) // NULLIF(2 * s.cohort_size, 0) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS retention_pct
FROM g JOIN s USING (cohort_month)
