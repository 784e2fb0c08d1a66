-- The size and soundness of the order facts.
WITH facts AS (FROM $order_delays LEFT JOIN order_items USING (order_id)),
     shared AS (SELECT order_id FROM facts GROUP BY order_id HAVING count(DISTINCT seller_id) > 1)
SELECT count(*) AS number_of_rows,
       count(DISTINCT order_id) AS unique_orders,
       (SELECT count(*) FROM shared) AS multiseller_orders,
       round_even(10000 * count(*) FILTER (is_delayed) / nullif(count(*), 0), 0) / 100 AS delayed_orders_percentage,
       count(*) FILTER (order_delivered_customer_date < order_purchase_timestamp) AS negative_delivery_rows
FROM facts
