-- Orders with a time that precedes the one it should follow.
FROM (SELECT order_id,
             epoch(order_purchase_timestamp - order_approved_at)::BIGINT AS approved_before_purchase,
             epoch(order_purchase_timestamp - order_delivered_customer_date)::BIGINT AS delivered_before_purchase,
             epoch(order_delivered_carrier_date - order_delivered_customer_date)::BIGINT AS delivered_before_carrier
      FROM $order_delays)
UNPIVOT (seconds_early FOR anomaly IN (approved_before_purchase, delivered_before_purchase, delivered_before_carrier))
WHERE seconds_early > 0
