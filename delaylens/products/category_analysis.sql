-- The category table.
SELECT product_category_name,
       sum(total_revenue) AS total_category_revenue,
       avg(average_review_score) AS average_review_score,
       sum(total_sales)::BIGINT AS total_sales,
       count(*) AS total_products,
       sum(total_revenue) / nullif(sum(sum(total_revenue)) OVER (), 0) AS revenue_share,
       sum(total_revenue) / sum(total_sales) AS revenue_per_sale,
       avg((segment = 'Star')::INT) AS star,
       avg((segment = 'Risky')::INT) AS risky,
       avg((segment = 'Opportunity')::INT) AS opportunity,
       avg((segment = 'Low Value')::INT) AS low_value,
       low_value AS risky_product_pct,
       star AS star_product_pct
FROM $segmented_products
WHERE product_category_name IS NOT NULL
GROUP BY product_category_name
