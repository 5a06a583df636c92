-- Distinct reviews with valid survey and answer times: per score, mean whole hours to answer.
WITH d AS (SELECT DISTINCT * FROM order_reviews),
t AS (SELECT review_score, CASE WHEN regexp_full_match(review_creation_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END AS c, CASE WHEN regexp_full_match(review_answer_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') END AS a FROM d),
g AS (SELECT review_score, count(*)::BIGINT AS answered_count, sum(date_sub('hour', c, a))::HUGEINT AS s
      FROM t WHERE c IS NOT NULL AND a IS NOT NULL GROUP BY review_score)
SELECT review_score, answered_count,
  CAST(CAST(sign(s) * ((200 * abs(s) + answered_count) // (2 * answered_count)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS avg_hours
FROM g
