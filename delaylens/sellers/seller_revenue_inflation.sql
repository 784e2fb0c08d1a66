-- Each seller's revenue as the seller table reports it, and with payments divided among an order's items.
WITH paid AS (SELECT order_id, sum(payment_value) AS payment FROM $typed_payments GROUP BY order_id),
     shares AS (
         SELECT seller_id, coalesce(payment, 0) / count(*) OVER (PARTITION BY order_id) AS part
         FROM order_items JOIN market_orders USING (order_id) LEFT JOIN paid USING (order_id)
     )
SELECT seller_id,
       total_revenue AS reported_revenue,
       sum(part) AS allocated_revenue,
       total_revenue / nullif(sum(part), 0) AS inflation
FROM shares JOIN $seller_performance USING (seller_id)
GROUP BY seller_id, total_revenue
