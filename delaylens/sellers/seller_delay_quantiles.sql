-- The median and 90th-percentile delay over each seller's detail rows.
SELECT seller_id,
       count(*) AS delay_rows,
       quantile_cont(delivery_delay_days, 0.5) AS approx_median,
       quantile_cont(delivery_delay_days, 0.9) AS approx_p90
FROM $order_facts_reviews_revenue
WHERE seller_id IS NOT NULL AND delivery_delay_days IS NOT NULL
GROUP BY seller_id
