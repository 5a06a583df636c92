-- Review rows and mean score per day of a valid creation date.
WITH t AS (SELECT CAST(CASE WHEN regexp_full_match(review_creation_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END AS DATE) AS day, review_score FROM order_reviews),
g AS (SELECT day, count(*)::BIGINT AS review_count, sum(review_score)::HUGEINT AS s, count(review_score) AS n FROM t WHERE day IS NOT NULL GROUP BY day)
SELECT day, review_count, CAST(CAST((200 * s + n) // NULLIF(2 * n, 0) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS avg_score FROM g
