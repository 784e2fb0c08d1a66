-- The hours of each stage of delivery, for late and for other orders.
WITH timed AS (
    SELECT is_delayed,
           epoch(order_approved_at - order_purchase_timestamp) / 3600 AS approval,
           epoch(order_delivered_carrier_date - order_approved_at) / 3600 AS handling,
           epoch(order_delivered_customer_date - order_delivered_carrier_date) / 3600 AS transit
    FROM $order_delays
)
SELECT stage, is_delayed,
       count(*) AS orders,
       count(*) FILTER (duration < 0) AS negative_orders,
       avg(duration) AS avg_hours,
       quantile_cont(duration, 0.5) AS median_hours,
       quantile_cont(duration, 0.9) AS p90_hours
FROM timed UNPIVOT (duration FOR stage IN (approval, handling, transit))
GROUP BY stage, is_delayed
