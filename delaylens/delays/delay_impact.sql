-- Reviews and revenue over the detail rows of late and of other orders.
SELECT is_delayed,
       avg(review_score) AS avg_review_score,
       avg(payment_value) AS avg_revenue,
       coalesce(sum(payment_value), 0) AS total_revenue,
       count(DISTINCT order_id) AS total_order
FROM $order_facts_reviews_revenue
GROUP BY is_delayed
