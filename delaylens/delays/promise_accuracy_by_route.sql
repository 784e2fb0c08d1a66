-- Promised against needed delivery days from each seller state to each customer state.
SELECT seller_state, customer_state,
       count(*) AS shipments,
       100 * avg(is_delayed::INT) AS late_pct,
       quantile_cont(estimated_delivery_days, 0.5) AS median_promised_days,
       quantile_cont(delivery_days, 0.5) AS median_delivery_days,
       quantile_cont(delivery_delay_days, 0.95) AS days_to_add
FROM $shipments
LEFT JOIN sellers USING (seller_id)
LEFT JOIN market_customers USING (customer_id)
WHERE delivery_delay_days IS NOT NULL
GROUP BY seller_state, customer_state
