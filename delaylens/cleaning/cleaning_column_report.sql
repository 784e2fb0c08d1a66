-- The action taken on every column, and its missing values before and after.
SELECT dataset, column_name,
       count(row_id) - count(usable) AS missing_before,
       action,
       CASE WHEN action <> 'dropped' THEN count(*) FILTER (survives AND usable IS NULL) END AS missing_after
FROM $cleaned_cells
GROUP BY dataset, column_name, action
