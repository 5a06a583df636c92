-- Products with a category, empty text kept.
SELECT * FROM products WHERE product_category_name IS NOT NULL
