-- The mean seller of each risk level.
WITH means AS (
    SELECT seller_risk,
           avg(total_revenue) AS avg_revenue,
           avg(average_review_score) AS avg_review,
           avg(percentage_late_deliveries) AS avg_delay,
           count(seller_id) AS seller_count
    FROM $risk_levels LEFT JOIN $seller_performance USING (seller_risk)
    GROUP BY seller_risk
)
SELECT *,
       avg_revenue / nullif(max(avg_revenue) OVER (), 0) AS revenue_norm,
       avg_review / nullif(max(avg_review) OVER (), 0) AS review_score_norm,
       avg_delay / nullif(max(avg_delay) OVER (), 0) AS delay_rate_norm
FROM means
