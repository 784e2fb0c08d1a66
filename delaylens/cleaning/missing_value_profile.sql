-- The missing values of every column.
SELECT dataset, column_name,
       count(row_id) AS row_count,
       count(row_id) - count(value) AS missing_count,
       100 * missing_count / nullif(row_count, 0) AS missing_pct
FROM $archive_cells
GROUP BY dataset, column_name
