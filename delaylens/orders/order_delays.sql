-- Every order with its times parsed and its delivery measures.
WITH timed AS (
    SELECT order_id, customer_id, order_status,
           CASE WHEN strftime(try_strptime(COLUMNS('date|timestamp|_at'), '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
                     = COLUMNS('date|timestamp|_at')
                THEN try_cast(COLUMNS('date|timestamp|_at') AS TIMESTAMP) END
    FROM market_orders
)
SELECT *,
       floor(epoch(order_approved_at - order_purchase_timestamp) / 86400)::INT AS order_approval_delay,
       floor(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400)::INT AS delivery_days,
       floor(epoch(order_estimated_delivery_date - order_purchase_timestamp) / 86400)::INT AS estimated_delivery_days,
       delivery_days - estimated_delivery_days AS delivery_delay_days,
       coalesce(delivery_delay_days > 0, false) AS is_delayed,
       coalesce(delivery_delay_days < 0, false) AS is_early
FROM timed
