-- Lateness and reviews by month of purchase.
WITH months AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
           count(*) AS orders,
           count(*) FILTER (is_delayed) AS late_orders,
           100 * late_orders / count(*) AS late_pct,
           avg(review) FILTER (is_delayed) AS avg_review_late,
           avg(review) FILTER (NOT is_delayed) AS avg_review_other
    FROM $reviewed_orders
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY purchase_month
)
SELECT this.*, this.late_pct - earlier.late_pct AS late_pct_change
FROM months this
LEFT JOIN months earlier ON earlier.purchase_month + INTERVAL 1 MONTH = this.purchase_month
