-- Lateness by the great-circle distance between the zip prefixes of seller and customer.
WITH places AS (
    SELECT geolocation_zip_code_prefix AS prefix,
           radians(median(geolocation_lat)) AS lat,
           radians(median(geolocation_lng)) AS lng
    FROM geolocation
    WHERE geolocation_lat::VARCHAR NOT LIKE '%nan' AND geolocation_lng::VARCHAR NOT LIKE '%nan'
    GROUP BY prefix
), trips AS (
    SELECT is_delayed, delivery_delay_days,
           2 * 6371 * asin(sqrt(sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lng - a.lng) / 2) ** 2)) AS km
    FROM $shipments
    LEFT JOIN sellers USING (seller_id)
    LEFT JOIN market_customers USING (customer_id)
    LEFT JOIN places a ON a.prefix = seller_zip_code_prefix
    LEFT JOIN places b ON b.prefix = customer_zip_code_prefix
)
SELECT coalesce(floor(km / 250) * 250, -1)::INT AS band_start_km,
       count(*) AS shipments,
       count(*) FILTER (is_delayed) AS late_shipments,
       avg(delivery_delay_days) AS avg_delay_days
FROM trips
GROUP BY band_start_km
