-- Every known order once for each of its sellers.
SELECT *
FROM (SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL)
JOIN $order_delays USING (order_id)
