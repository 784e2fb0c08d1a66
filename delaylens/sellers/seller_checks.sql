-- The number of sellers and the percentage at high risk.
SELECT count(*) AS total_sellers, 100 * avg((percentage_late_deliveries > 30)::INT) AS high_risk_seller_percentage
FROM $seller_performance
