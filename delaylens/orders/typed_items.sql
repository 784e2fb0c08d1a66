-- Every item with its deadline parsed and null for NaN.
-- NaN is tested as text: DuckDB may drop an isnan test on the strength of a Parquet file's minimum and maximum.
SELECT order_id, order_item_id, product_id, seller_id,
       CASE WHEN strftime(try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = shipping_limit_date
            THEN try_cast(shipping_limit_date AS TIMESTAMP) END AS shipping_limit_date,
       if(price::VARCHAR LIKE '%nan', NULL, price) AS price,
       if(freight_value::VARCHAR LIKE '%nan', NULL, freight_value) AS freight_value
FROM order_items
