-- The sellers above each late percentage, and their revenue.
SELECT threshold,
       count(seller_id) AS total_sellers,
       count(*) FILTER (percentage_late_deliveries > threshold) AS sellers_above,
       coalesce(sum(total_revenue) FILTER (percentage_late_deliveries > threshold), 0) AS revenue_above
FROM (VALUES (10), (20), (30)) AS lines(threshold)
LEFT JOIN $seller_performance ON true
GROUP BY threshold
