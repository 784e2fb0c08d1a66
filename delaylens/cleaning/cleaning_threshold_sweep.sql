-- What is left of every table under six pairs of thresholds.
SELECT dataset, high_pct, low_pct,
       count(DISTINCT row_id) - count(DISTINCT row_id) FILTER (usable IS NULL AND missing_share < low_pct / 100) AS final_rows,
       count(DISTINCT column_name) FILTER (coalesce(missing_share, 0) < high_pct / 100)::INT AS final_cols
FROM $cleaned_cells, (VALUES (50), (90)) AS highs(high_pct), (VALUES (1), (5), (10)) AS lows(low_pct)
GROUP BY dataset, high_pct, low_pct
