-- One scatter point per seller, sized from 20 to 200 by its number of orders.
SELECT seller_id, percentage_late_deliveries, total_revenue, seller_risk, total_orders,
       20 + 180 * coalesce((total_orders - min(total_orders) OVER ())
                           / nullif(max(total_orders) OVER () - min(total_orders) OVER (), 0), 0) AS marker_size
FROM $seller_performance
