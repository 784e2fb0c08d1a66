-- Every version of every order, with the period in which it was current.
WITH versions AS (
    SELECT *, row_number() OVER in_turn::INT AS version, lead(exported_at) OVER in_turn AS valid_to
    FROM (SELECT DISTINCT * FROM order_updates UNION ALL BY NAME FROM market_orders)
    WINDOW in_turn AS (PARTITION BY order_id ORDER BY exported_at NULLS FIRST, change_id)
)
SELECT v.order_id, version, change_id, exported_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
       v.order_status, delivery_delay_days
FROM versions v
JOIN (
    WITH market_orders AS (
        SELECT * EXCLUDE (exported_at) REPLACE ({'id': order_id, 'version': version} AS order_id) FROM versions
    )
    FROM $order_delays
) d ON d.order_id = {'id': v.order_id, 'version': version}
