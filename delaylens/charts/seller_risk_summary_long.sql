-- One row per risk level and normalised measure.
SELECT seller_risk,
       unnest(['Revenue', 'Review Score', 'Delay Rate']) AS metric,
       unnest([revenue_norm, review_score_norm, delay_rate_norm]) AS value
FROM $seller_risk_buckets
