-- The exact counts that the sketches of orders and buyers estimate.
SELECT product_category_name,
       date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
       count(*) AS item_rows,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_unique_id) AS buyers
FROM order_items
JOIN products USING (product_id)
JOIN $order_delays USING (order_id)
LEFT JOIN market_customers USING (customer_id)
WHERE product_category_name IS NOT NULL AND order_purchase_timestamp IS NOT NULL
GROUP BY CUBE (product_category_name, purchase_month)
HAVING count(*) > 0
