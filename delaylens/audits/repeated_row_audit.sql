-- How often whole rows repeat in each table.
WITH copies(dataset, n) AS (
    SELECT 'market_orders', count(*) FROM market_orders t GROUP BY t
    UNION ALL SELECT 'market_customers', count(*) FROM market_customers t GROUP BY t
    UNION ALL SELECT 'order_payments', count(*) FROM $typed_payments t GROUP BY t
    UNION ALL SELECT 'order_reviews', count(*) FROM order_reviews t GROUP BY t
    UNION ALL SELECT 'products', count(*) FROM products t GROUP BY t
    UNION ALL SELECT 'sellers', count(*) FROM sellers t GROUP BY t
    UNION ALL SELECT 'order_items', count(*) FROM order_items
              GROUP BY order_id, order_item_id, product_id, seller_id, shipping_limit_date,
                       if(price::VARCHAR LIKE '%nan', NULL, price), if(freight_value::VARCHAR LIKE '%nan', NULL, freight_value)
    UNION ALL SELECT 'geolocation', count(*) FROM geolocation
              GROUP BY geolocation_zip_code_prefix, geolocation_city, geolocation_state,
                       if(geolocation_lat::VARCHAR LIKE '%nan', NULL, geolocation_lat), if(geolocation_lng::VARCHAR LIKE '%nan', NULL, geolocation_lng)
)
SELECT dataset,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       count(n) AS distinct_rows,
       row_count - distinct_rows AS surplus_rows,
       coalesce(max(n), 0) AS max_copies
FROM (SELECT DISTINCT dataset FROM $archive_columns) LEFT JOIN copies USING (dataset)
GROUP BY dataset
