-- The exact counts that the sketches of distinct values estimate.
SELECT dataset, column_name, count(value) AS present_count, count(DISTINCT value) AS distinct_values
FROM $archive_cells
GROUP BY dataset, column_name
