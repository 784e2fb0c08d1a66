-- Every order with its customer, once per item.
SELECT o.order_id, o.customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       c.* EXCLUDE (customer_id), i.* EXCLUDE (order_id),
       order_approval_delay, delivery_days, estimated_delivery_days, delivery_delay_days, is_delayed, is_early
FROM $order_delays o
LEFT JOIN market_customers c ON c.customer_id = o.customer_id
LEFT JOIN $typed_items i ON i.order_id = o.order_id
