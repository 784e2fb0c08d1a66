-- Each seller's late share over the 90 days up to each day with an order.
WITH dated AS (
    SELECT seller_id, order_purchase_timestamp::DATE AS purchase_date, is_delayed FROM $shipments WHERE purchase_date IS NOT NULL
), rates AS (
    SELECT DISTINCT seller_id, purchase_date,
           count(*) OVER recent AS orders_90d,
           count(*) FILTER (is_delayed) OVER recent AS late_orders_90d
    FROM dated
    WINDOW recent AS (PARTITION BY seller_id ORDER BY purchase_date RANGE INTERVAL 89 DAY PRECEDING)
)
SELECT rates.*, 100 * late_orders_90d / orders_90d AS late_pct, seller_risk
FROM rates JOIN $risk_levels ON 100 * late_orders_90d > above * orders_90d AND 100 * late_orders_90d <= up_to * orders_90d
