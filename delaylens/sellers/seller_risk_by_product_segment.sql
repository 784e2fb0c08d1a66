-- Items by the risk level of their seller and the segment of their product.
WITH labelled AS (
    SELECT seller_risk, product_segment, seller_id, product_id, i.price + freight_value AS revenue
    FROM $typed_items i JOIN $seller_performance USING (seller_id) JOIN $segmented_products USING (product_id)
)
SELECT seller_risk, product_segment,
       count(seller_id) AS item_rows,
       count(DISTINCT seller_id) AS sellers,
       count(DISTINCT product_id) AS products,
       coalesce(sum(revenue), 0) AS item_revenue,
       item_revenue / nullif(sum(sum(revenue)) OVER (PARTITION BY seller_risk), 0) AS share_of_level
FROM (FROM $risk_levels, $segment_names)
LEFT JOIN labelled USING (seller_risk, product_segment)
GROUP BY seller_risk, product_segment
