-- The running share of late orders, from the seller with the most to the one with the fewest.
WITH counted AS (SELECT seller_id, count(*) AS orders, count(*) FILTER (is_delayed) AS late_orders FROM $shipments GROUP BY ALL)
SELECT *,
       row_number() OVER so_far AS ordinal,
       row_number() OVER so_far / count(*) OVER () AS seller_share,
       sum(late_orders) OVER so_far / nullif(sum(late_orders) OVER (), 0) AS cumulative_late_share,
       sum(orders) OVER so_far / sum(orders) OVER () AS cumulative_order_share
FROM counted
WINDOW so_far AS (ORDER BY late_orders DESC, seller_id)
