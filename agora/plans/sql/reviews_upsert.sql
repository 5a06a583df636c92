-- One row per review and order: the latest answered version.
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY review_id, order_id
    ORDER BY review_answer_timestamp DESC NULLS LAST, review_creation_date DESC NULLS LAST, review_score DESC NULLS LAST,
             review_comment_message DESC NULLS LAST, review_comment_title DESC NULLS LAST) AS rn
  FROM order_reviews) WHERE rn = 1
