-- Every column of the eight archive tables.
SELECT table_name AS dataset, column_name, ordinal_position::INT AS ordinal, data_type,
       regexp_matches(lower(column_name), 'date|timestamp|_at') AS is_time
FROM information_schema.columns
WHERE table_name IN ('market_orders', 'market_customers', 'order_items', 'order_payments',
                     'order_reviews', 'products', 'sellers', 'geolocation')
