-- The reviews of late and of other orders in each category.
SELECT product_category_name,
       count(*) AS orders,
       count(*) FILTER (is_delayed) AS late_orders,
       avg(review) FILTER (is_delayed) AS avg_review_late,
       avg(review) FILTER (NOT is_delayed) AS avg_review_other,
       avg_review_other - avg_review_late AS review_gap
FROM (SELECT DISTINCT order_id, product_category_name FROM order_items JOIN products USING (product_id))
JOIN $reviewed_orders USING (order_id)
WHERE product_category_name IS NOT NULL
GROUP BY product_category_name
