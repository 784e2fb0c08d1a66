-- The size of the item table.
SELECT count(*) AS number_of_rows,
       count(DISTINCT order_id) AS unique_order_ids,
       count(DISTINCT product_id) AS unique_product_ids
FROM $order_products_table
