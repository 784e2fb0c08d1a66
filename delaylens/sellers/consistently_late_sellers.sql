-- The ten sellers whose late share has the highest lower bound, by the Wilson score interval at 95%.
WITH shares AS (
    SELECT seller_id, count(*) AS n, count(*) FILTER (is_delayed) AS late, late / n AS p, 1.96::DOUBLE AS z
    FROM $shipments
    GROUP BY seller_id
    HAVING late > 0
), bounded AS (
    SELECT *, 100 * (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n) AS bound
    FROM shares
)
SELECT row_number() OVER (ORDER BY bound DESC, seller_id)::INT AS ordinal,
       seller_id, n AS orders, late AS late_orders, 100 * p AS late_pct, bound AS late_pct_at_least
FROM bounded
QUALIFY ordinal <= 10
