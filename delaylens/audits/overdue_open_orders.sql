-- Undelivered orders whose promise lies at least a day before the latest purchase.
WITH timed AS (SELECT *, max(order_purchase_timestamp) OVER () AS latest FROM $order_delays)
SELECT order_id, order_status,
       floor(epoch(latest - order_estimated_delivery_date) / 86400)::INT AS days_overdue,
       (SELECT count(DISTINCT seller_id) FROM order_items i WHERE i.order_id = timed.order_id) AS sellers,
       coalesce((SELECT sum(payment_value) FROM $typed_payments p WHERE p.order_id = timed.order_id), 0) AS paid
FROM timed
WHERE order_delivered_customer_date IS NULL AND order_estimated_delivery_date + INTERVAL 24 HOUR <= latest
