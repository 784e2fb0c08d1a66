-- Lateness by city, by state and overall.
SELECT ['city', 'state', 'all'][1 + grouping(customer_city) + grouping(customer_state)] AS level,
       customer_state, customer_city,
       count(*) AS orders,
       count(*) FILTER (is_delayed) AS late_orders,
       100 * late_orders / count(*) AS late_pct,
       avg(delivery_delay_days) AS avg_delay_days
FROM $order_delays LEFT JOIN market_customers USING (customer_id)
GROUP BY ROLLUP (customer_state, customer_city)
HAVING count(*) > 0
