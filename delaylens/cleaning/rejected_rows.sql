-- The rows that cleaning drops, each with the required columns that it lacks or holds no valid time in.
SELECT dataset,
       any_value(cell) FILTER (ordinal = 1) AS row_key,
       coalesce(list(column_name ORDER BY ordinal) FILTER (is_at_fault AND value IS NULL), []) AS absent_columns,
       coalesce(list(column_name ORDER BY ordinal) FILTER (is_at_fault AND value IS NOT NULL), []) AS unreadable_columns,
       coalesce(list(value ORDER BY ordinal) FILTER (is_at_fault AND value IS NOT NULL), []) AS unreadable_values
FROM (SELECT *, action = 'required' AND usable IS NULL AS is_at_fault FROM $cleaned_cells WHERE row_id IS NOT NULL)
GROUP BY dataset, row_id
HAVING bool_or(is_at_fault)
