-- The median revenue and the mean review of all sold products.
SELECT count(*) AS products,
       count(average_review_score) AS reviewed_products,
       median(round(total_revenue * 100)) / 100 AS revenue_threshold,
       favg(average_review_score) AS review_threshold
FROM $product_sales
