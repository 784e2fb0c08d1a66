-- A Gaussian kernel density of the sellers' late percentages, at 200 points.
WITH rates AS (SELECT percentage_late_deliveries AS rate FROM $seller_performance),
     shape AS (
         SELECT min(rate) AS lowest, max(rate) - min(rate) AS width, stddev_samp(rate) * pow(count(*), -0.2) AS bandwidth
         FROM rates HAVING min(rate) < max(rate)
     ),
     grid AS (SELECT *, lowest + width * (point - 1) / 199 AS x FROM shape, range(1, 201) AS numbers(point))
SELECT point::INT AS point, x,
       avg(exp(-pow((x - rate) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density,
       density * count(*) * width / 25 AS curve_height
FROM grid, rates
GROUP BY point, x, width
