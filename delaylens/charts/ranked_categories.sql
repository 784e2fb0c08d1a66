-- The category table, numbered from the highest revenue down.
SELECT row_number() OVER (ORDER BY round(total_category_revenue, 2) DESC, product_category_name)::INT AS ordinal, *
FROM $category_analysis
