-- The products in each segment, largest first.
SELECT product_segment, count(*) AS products, row_number() OVER (ORDER BY count(*) DESC, product_segment)::INT AS ordinal
FROM $segmented_products
GROUP BY product_segment
