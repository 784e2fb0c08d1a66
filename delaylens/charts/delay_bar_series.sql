-- The bars of the five delay charts.
WITH statuses AS (
    SELECT *, if(is_delayed, 'Delayed Delivery', 'On-Time Delivery') AS label, 1 + is_delayed::INT AS ordinal FROM $delay_impact
), buckets AS (FROM $delay_bucket_analysis), bars AS (
    SELECT 'avg_review_score_by_delay' AS chart, label, ordinal, avg_review_score AS value FROM statuses
    UNION ALL SELECT 'avg_revenue_by_delay', label, ordinal, avg_revenue FROM statuses
    UNION ALL SELECT 'avg_review_score_by_delay_bucket', delay_bucket, bucket_order, avg_review_score FROM buckets
    UNION ALL SELECT 'avg_revenue_by_delay_bucket', delay_bucket, bucket_order, avg_revenue FROM buckets
    UNION ALL SELECT 'total_order_by_delay_bucket', delay_bucket, bucket_order, total_order FROM buckets
)
SELECT *,
       CASE WHEN chart LIKE 'avg%' THEN round(value::DECIMAL(38, 6), 2)::VARCHAR END AS value_text,
       CASE WHEN chart LIKE 'avg%' THEN value + 0.02 * max(value) OVER (PARTITION BY chart) END AS text_height
FROM bars
