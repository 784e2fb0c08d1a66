-- Buyers who bought again within 180 days, by the outcome of their first order.
WITH purchases AS (
    SELECT customer_unique_id AS person, order_id, order_purchase_timestamp AS bought, delivery_delay_days AS delay
    FROM $order_delays JOIN market_customers USING (customer_id)
    WHERE person IS NOT NULL AND bought IS NOT NULL
), firsts AS (
    FROM purchases QUALIFY row_number() OVER (PARTITION BY person ORDER BY bought, order_id) = 1
), buyers AS (
    SELECT CASE WHEN delay IS NULL THEN 'unknown' WHEN delay > 0 THEN 'late' ELSE 'on_time' END AS first_outcome,
           EXISTS (FROM purchases later
                   WHERE later.person = firsts.person
                     AND later.bought > firsts.bought AND later.bought <= firsts.bought + INTERVAL 180 DAY) AS came_back
    FROM firsts
    WHERE bought + INTERVAL 180 DAY <= (SELECT max(bought) FROM purchases)
)
SELECT first_outcome, count(*) AS persons, count(*) FILTER (came_back) AS returned, 100 * returned / persons AS return_pct
FROM buyers
GROUP BY first_outcome
