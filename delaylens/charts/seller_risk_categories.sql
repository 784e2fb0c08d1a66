-- The number of sellers at each risk level that occurs.
SELECT seller_risk, count(*) AS sellers, list_position(['Low Risk', 'Medium Risk', 'High Risk'], seller_risk) AS ordinal
FROM $seller_performance
GROUP BY seller_risk
