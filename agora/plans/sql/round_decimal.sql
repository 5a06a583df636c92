-- Every line's exact price and the price rounded to one place, halves away from zero.
SELECT order_id, order_item_id, CAST(price AS DECIMAL(12,2)) AS price, CAST(round(CAST(price AS DECIMAL(12,2)), 1) AS DECIMAL(12,1)) AS price_1dp FROM order_items
