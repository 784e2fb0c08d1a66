-- The part of each category's revenue that comes from risky products.
SELECT product_category_name,
       sum(total_revenue) AS total_category_revenue,
       count(*) FILTER (segment = 'Risky') AS risky_products,
       coalesce(sum(total_revenue) FILTER (segment = 'Risky'), 0) AS risky_revenue,
       risky_revenue / nullif(total_category_revenue, 0) AS risky_revenue_share
FROM $segmented_products
WHERE product_category_name IS NOT NULL
GROUP BY product_category_name
