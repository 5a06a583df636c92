-- Distinct accounts and persons per stored customer state.
SELECT customer_state AS state, count(DISTINCT customer_id)::BIGINT AS customer_count,
  count(DISTINCT customer_unique_id)::BIGINT AS person_count
FROM shop_customers GROUP BY customer_state
