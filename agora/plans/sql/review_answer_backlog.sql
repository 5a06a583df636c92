-- Per creation day of the latest version of each review and order pair: surveys, and those unanswered seven days on.
WITH cur AS (SELECT * FROM (
  SELECT *, row_number() OVER (
    PARTITION BY review_id, order_id
    ORDER BY review_answer_timestamp DESC NULLS LAST, review_creation_date DESC NULLS LAST, review_score DESC NULLS LAST,
             review_comment_message DESC NULLS LAST, review_comment_title DESC NULLS LAST) AS rn
  FROM order_reviews) WHERE rn = 1),
t AS (SELECT CASE WHEN regexp_full_match(review_creation_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END AS c,
             CASE WHEN regexp_full_match(review_answer_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') END AS a
      FROM cur),
g AS (SELECT CAST(c AS DATE) AS creation_day, count(*)::BIGINT AS survey_count,
             count(*) FILTER (WHERE a IS NULL OR a > c + INTERVAL 7 DAY)::BIGINT AS backlog_count
      FROM t WHERE c IS NOT NULL GROUP BY 1)
SELECT creation_day, survey_count, backlog_count,
  CAST(CAST((2 * 10000 * backlog_count::HUGEINT + survey_count) // NULLIF(2 * survey_count, 0) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS backlog_pct
FROM g
