-- Each seller's missed hand-over deadlines, and the late deliveries after missed and after met ones.
WITH handovers AS (
    SELECT seller_id, is_delayed, order_delivered_carrier_date > min(shipping_limit_date) AS is_missed
    FROM $typed_items JOIN $order_delays USING (order_id)
    GROUP BY order_id, seller_id, is_delayed, order_delivered_carrier_date
)
SELECT seller_id,
       count(*) AS shipments,
       count(*) FILTER (is_missed) AS missed_deadlines,
       count(*) FILTER (is_delayed AND is_missed) AS late_after_missed,
       count(*) FILTER (is_delayed AND NOT is_missed) AS late_after_met,
       100 * missed_deadlines / shipments AS missed_pct
FROM handovers
WHERE seller_id IS NOT NULL AND is_missed IS NOT NULL
GROUP BY seller_id
