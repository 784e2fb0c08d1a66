-- The text columns with two to nine distinct values, and those values.
SELECT dataset, column_name,
       count(DISTINCT value) BETWEEN 2 AND 9 AS is_categorical,
       CASE WHEN is_categorical THEN count(DISTINCT value)::INT END AS category_count,
       CASE WHEN is_categorical THEN list_sort(list(DISTINCT value) FILTER (value IS NOT NULL)) END AS categories
FROM $archive_cells
WHERE data_type = 'VARCHAR' AND NOT is_time AND column_name NOT LIKE '%zip_code_prefix'
GROUP BY dataset, column_name
