-- Per link between two tables, the keys on either side that have no partner.
WITH links(link, parent) AS (
    VALUES ('market_orders.customer_id', 'customer'), ('order_items.order_id', 'order'), ('order_payments.order_id', 'order'),
           ('order_reviews.order_id', 'order'), ('order_items.product_id', 'product'), ('order_items.seller_id', 'seller')
), children(link, id) AS (
    SELECT 'market_orders.customer_id', customer_id FROM market_orders
    UNION ALL SELECT 'order_items.order_id', order_id FROM order_items
    UNION ALL SELECT 'order_payments.order_id', order_id FROM order_payments
    UNION ALL SELECT 'order_reviews.order_id', order_id FROM order_reviews
    UNION ALL SELECT 'order_items.product_id', product_id FROM order_items
    UNION ALL SELECT 'order_items.seller_id', seller_id FROM order_items
), parents(parent, id) AS (
    SELECT 'customer', customer_id FROM market_customers
    UNION ALL SELECT 'order', order_id FROM market_orders
    UNION ALL SELECT 'product', product_id FROM products
    UNION ALL SELECT 'seller', seller_id FROM sellers
), matched AS (
    FROM (SELECT *, true AS is_child FROM children)
    FULL JOIN (SELECT link, id, true AS is_parent FROM links JOIN parents USING (parent)) USING (link, id)
)
SELECT link,
       count(is_child) AS child_rows,
       count(is_child) FILTER (id IS NULL) AS null_rows,
       count(id) FILTER (is_parent IS NULL) AS orphan_rows,
       count(DISTINCT id) FILTER (is_parent IS NULL) AS orphan_keys,
       count(is_parent) FILTER (is_child IS NULL) AS unused_parents
FROM links LEFT JOIN matched USING (link)
GROUP BY link
