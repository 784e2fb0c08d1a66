-- One point per product, with the mean lines.
SELECT product_id, total_revenue, average_review_score, total_sales,
       avg(total_revenue) OVER () AS mean_revenue,
       avg(average_review_score) OVER () AS mean_review
FROM $product_sales
