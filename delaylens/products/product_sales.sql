-- Every sold product's figures over its items, each item once per review of its order.
SELECT product_id,
       coalesce(sum(price + freight_value), 0) AS total_revenue,
       avg(review_score) AS average_review_score,
       count(*) AS total_sales,
       avg(price) AS average_price,
       product_category_name,
       first(price ORDER BY order_id, order_item_id, price NULLS LAST) AS price
FROM $order_products_table LEFT JOIN order_reviews USING (order_id)
WHERE product_id IS NOT NULL
GROUP BY product_id, product_category_name
