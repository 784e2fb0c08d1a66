-- Every seller's figures over its detail rows.
WITH measured AS (
    SELECT seller_id,
           count(DISTINCT order_id) AS total_orders,
           avg(delivery_delay_days) AS avg_delay_days,
           quantile_cont(delivery_delay_days, 0.5) AS median_delay_days,
           stddev_samp(delivery_delay_days) AS delay_std,
           quantile_cont(delivery_delay_days, 0.9) AS p90_delay,
           100 * count(*) FILTER (is_delayed) / count(*) AS percentage_late_deliveries,
           100 - percentage_late_deliveries AS on_time_delivery_rate,
           coalesce(sum(payment_value), 0) AS total_revenue,
           avg(payment_value) AS average_revenue_per_order,
           avg(review_score) AS average_review_score
    FROM $order_facts_reviews_revenue
    WHERE seller_id IS NOT NULL
    GROUP BY seller_id
)
SELECT measured.*, seller_risk
FROM measured JOIN $risk_levels ON percentage_late_deliveries > above AND percentage_late_deliveries <= up_to
