-- For every day from the first purchase to the last, the orders that were under way.
WITH spans AS (
    SELECT order_purchase_timestamp::DATE AS bought, order_delivered_customer_date::DATE AS arrived,
           order_estimated_delivery_date::DATE AS promised
    FROM $order_delays
    WHERE coalesce(order_status NOT IN ('canceled', 'unavailable'), true) AND bought <= coalesce(arrived, bought)
), days AS (
    SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE AS day FROM spans
), seen AS (
    SELECT *, coalesce(arrived > day, true) AS is_open FROM days JOIN spans ON bought <= day
)
SELECT day,
       count(*) FILTER (bought = day) AS placed,
       count(*) FILTER (arrived = day) AS delivered,
       count(*) FILTER (is_open) AS open_orders,
       count(*) FILTER (is_open AND promised < day) AS overdue_orders,
       avg(day - bought) FILTER (is_open) AS avg_age_days
FROM seen
GROUP BY day
