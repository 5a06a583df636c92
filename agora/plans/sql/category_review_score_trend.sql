-- Per category and creation month: latest versions of review-order pairs, once per category of the order, and their mean score.
WITH cur AS (SELECT * FROM (
  SELECT *, row_number() OVER (
    PARTITION BY review_id, order_id
    ORDER BY review_answer_timestamp DESC NULLS LAST, review_creation_date DESC NULLS LAST, review_score DESC NULLS LAST,
             review_comment_message DESC NULLS LAST, review_comment_title DESC NULLS LAST) AS rn
  FROM order_reviews) WHERE rn = 1),
s AS (SELECT order_id, review_score,
             CAST(date_trunc('month', CASE WHEN regexp_full_match(review_creation_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                                           THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END) AS DATE) AS review_month
      FROM cur),
c AS (SELECT DISTINCT i.order_id, p.product_category_name AS category
      FROM order_items i JOIN products p ON p.product_id = i.product_id WHERE p.product_category_name IS NOT NULL),
g AS (SELECT c.category, s.review_month, count(*)::BIGINT AS review_count, sum(s.review_score)::HUGEINT AS t, count(s.review_score) AS n
      FROM s JOIN c ON c.order_id = s.order_id WHERE s.review_month IS NOT NULL GROUP BY 1, 2)
SELECT category, review_month, review_count,
  CAST(CAST(sign(t) * ((200 * abs(t) + n) // NULLIF(2 * n, 0)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS avg_score
FROM g
