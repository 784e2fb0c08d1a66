-- Sellers grouped by chains of shared orders. The lowest id is passed along the links until nothing changes.
WITH RECURSIVE
    sold AS (SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL),
    links AS (
        SELECT order_id, a.seller_id, b.seller_id AS partner
        FROM sold a JOIN sold b USING (order_id)
        WHERE a.seller_id <> b.seller_id
    ),
    grouped(seller_id, group_id) USING KEY (seller_id) AS (
        SELECT DISTINCT seller_id, seller_id FROM sold
        UNION ALL
        SELECT partner, min(grouped.group_id)
        FROM grouped JOIN links USING (seller_id) JOIN recurring.grouped known ON known.seller_id = partner
        WHERE grouped.group_id < known.group_id
        GROUP BY partner
    )
SELECT seller_id, group_id,
       count(*) OVER (PARTITION BY group_id) AS group_size,
       (SELECT count(DISTINCT order_id) FROM links WHERE links.seller_id = grouped.seller_id) AS shared_orders
FROM grouped
