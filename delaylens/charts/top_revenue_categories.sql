-- The five categories with the highest revenue.
SELECT ordinal, product_category_name, total_category_revenue FROM $ranked_categories WHERE ordinal <= 5
