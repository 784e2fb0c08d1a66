-- One point per category, with the mean lines.
SELECT product_category_name, total_category_revenue, average_review_score, total_sales,
       avg(total_category_revenue) OVER () AS mean_revenue,
       avg(average_review_score) OVER () AS mean_review
FROM $category_analysis
