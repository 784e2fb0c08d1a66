-- The orders and revenue of each status, and what cleaning removes of them.
WITH fates AS (
    SELECT max(cell) FILTER (column_name = 'order_id') AS order_id,
           max(value) FILTER (column_name = 'order_status') AS order_status,
           NOT survives AS is_dropped
    FROM $cleaned_cells
    WHERE dataset = 'market_orders' AND row_id IS NOT NULL
    GROUP BY row_id, survives
)
SELECT order_status,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (is_dropped) AS dropped_orders,
       coalesce(sum(payment_value), 0) AS revenue,
       coalesce(sum(payment_value) FILTER (is_dropped), 0) AS dropped_revenue
FROM fates LEFT JOIN $typed_payments USING (order_id)
GROUP BY order_status
