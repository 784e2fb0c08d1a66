-- The ten sellers with the highest late percentage.
SELECT row_number() OVER (ORDER BY percentage_late_deliveries DESC, seller_id)::INT AS ordinal,
       seller_id, percentage_late_deliveries, total_orders
FROM $seller_performance
QUALIFY ordinal <= 10
