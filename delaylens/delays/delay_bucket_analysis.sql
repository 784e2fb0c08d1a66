-- Reviews and revenue over the detail rows of each bucket of delay.
SELECT delay_bucket, bucket_order,
       avg(review_score) AS avg_review_score,
       avg(payment_value) AS avg_revenue,
       coalesce(sum(payment_value), 0) AS total_revenue,
       count(DISTINCT order_id) AS total_order
FROM $delay_buckets
LEFT JOIN $order_facts_reviews_revenue ON delivery_delay_days > above AND delivery_delay_days <= up_to
GROUP BY delay_bucket, bucket_order
