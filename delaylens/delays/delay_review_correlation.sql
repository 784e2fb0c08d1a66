-- How an order's review and its revenue go with its days late.
WITH outcomes AS (
    SELECT 'review' AS outcome, order_id, avg(review_score) AS y FROM order_reviews GROUP BY order_id
    UNION ALL
    SELECT 'revenue', order_id, round(sum(payment_value), 2) FROM $typed_payments GROUP BY order_id
), points AS (
    SELECT outcome, greatest(delivery_delay_days, 0) AS x, y
    FROM outcomes JOIN $order_delays USING (order_id)
    WHERE delivery_delay_days IS NOT NULL AND y IS NOT NULL
)
SELECT outcome,
       count(y) AS orders,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
FROM (VALUES ('review'), ('revenue')) AS kinds(outcome)
LEFT JOIN points USING (outcome)
GROUP BY outcome
