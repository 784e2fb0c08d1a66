-- The product table.
SELECT * EXCLUDE (segment) FROM $segmented_products
