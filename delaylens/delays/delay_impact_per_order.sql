-- Reviews and revenue per bucket of delay, with each order, review and payment counted once.
WITH reviews AS (SELECT order_id, avg(review_score) AS review FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY ALL),
     payments AS (SELECT order_id, sum(payment_value) AS revenue FROM (SELECT DISTINCT * FROM $typed_payments) GROUP BY ALL),
     outcomes AS (FROM $order_delays LEFT JOIN reviews USING (order_id) LEFT JOIN payments USING (order_id))
SELECT delay_bucket,
       count(order_id) AS orders,
       avg(review) AS avg_review_score,
       stddev_samp(review) / sqrt(count(review)) AS review_std_error,
       avg(revenue) AS avg_revenue,
       coalesce(sum(revenue), 0) AS total_revenue
FROM $delay_buckets
LEFT JOIN outcomes ON delivery_delay_days > above AND delivery_delay_days <= up_to
GROUP BY delay_bucket
