-- The three risky products with the highest revenue in each category.
SELECT product_category_name,
       row_number() OVER (PARTITION BY product_category_name ORDER BY round(total_revenue, 2) DESC, product_id)::INT AS ordinal,
       product_id, total_revenue, average_review_score
FROM $segmented_products
WHERE segment = 'Risky' AND product_category_name IS NOT NULL
QUALIFY ordinal <= 3
