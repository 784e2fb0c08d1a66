-- One row per cell of the archive, as text. "value" is null for markers; "usable" also for times that are not valid.
-- A table without rows gives one row per column, with a null "row_id".
WITH cells AS (
    FROM (SELECT 'market_orders' AS dataset, row_number() OVER () AS row_id, COLUMNS(*)::VARCHAR FROM market_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (dataset, row_id))))
    UNION ALL
    FROM (SELECT 'market_customers' AS dataset, row_number() OVER () AS row_id, COLUMNS(*)::VARCHAR FROM market_customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (dataset, row_id))))
    UNION ALL
    FROM (SELECT 'order_items' AS dataset, row_number() OVER () AS row_id, COLUMNS(*)::VARCHAR FROM order_items)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (dataset, row_id))))
    UNION ALL
    FROM (SELECT 'order_payments' AS dataset, row_number() OVER () AS row_id, COLUMNS(*)::VARCHAR FROM order_payments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (dataset, row_id))))
    UNION ALL
    FROM (SELECT 'order_reviews' AS dataset, row_number() OVER () AS row_id, COLUMNS(*)::VARCHAR FROM order_reviews)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (dataset, row_id))))
    UNION ALL
    FROM (SELECT 'products' AS dataset, row_number() OVER () AS row_id, COLUMNS(*)::VARCHAR FROM products)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (dataset, row_id))))
    UNION ALL
    FROM (SELECT 'sellers' AS dataset, row_number() OVER () AS row_id, COLUMNS(*)::VARCHAR FROM sellers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (dataset, row_id))))
    UNION ALL
    FROM (SELECT 'geolocation' AS dataset, row_number() OVER () AS row_id, COLUMNS(*)::VARCHAR FROM geolocation)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (dataset, row_id))))
), present AS (
    SELECT *, CASE WHEN cell NOT IN $missing_markers THEN cell END AS value
    FROM $archive_columns LEFT JOIN cells USING (dataset, column_name)
)
SELECT *,
       CASE WHEN NOT is_time OR strftime(try_strptime(value, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = value
            THEN value END AS usable
FROM present
