-- The sellers in each of 25 equal ranges of the late percentage.
WITH rates AS (SELECT percentage_late_deliveries AS rate FROM $seller_performance),
     span AS (
         SELECT min(rate) - if(min(rate) = max(rate), 0.5, 0) AS lowest, max(rate) + if(min(rate) = max(rate), 0.5, 0) AS highest
         FROM rates HAVING count(*) > 0
     ),
     bins AS (
         SELECT bin::INT AS bin,
                lowest + (highest - lowest) * (bin - 1) / 25 AS lower_edge,
                lowest + (highest - lowest) * bin / 25 AS upper_edge
         FROM span, range(1, 26) AS numbers(bin)
     )
SELECT bins.*, count(rate) AS sellers
FROM bins LEFT JOIN rates ON rate >= lower_edge - 1e-9 AND (rate < upper_edge - 1e-9 OR bin = 25)
GROUP BY ALL
