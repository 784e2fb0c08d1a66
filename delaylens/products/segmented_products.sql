-- Every sold product with its segment.
SELECT p.*, segment, product_segment
FROM $product_sales p, $product_segment_thresholds, $segment_names
WHERE high_revenue = (round(total_revenue * 100) / 100 >= revenue_threshold)
  AND high_review = coalesce(round(average_review_score - review_threshold, 12) >= 0, false)
