-- Every cell with the action taken on its column, and whether its row survives cleaning.
WITH shares AS (
    SELECT *, avg((usable IS NULL)::INT) FILTER (row_id IS NOT NULL) OVER (PARTITION BY dataset, column_name) AS missing_share
    FROM $archive_cells
), judged AS (
    SELECT *, CASE WHEN missing_share >= 0.9 THEN 'dropped' WHEN missing_share < 0.05 THEN 'required' ELSE 'kept' END AS action
    FROM shares
)
SELECT *, row_id IS NOT NULL AND NOT bool_or(action = 'required' AND usable IS NULL) OVER (PARTITION BY dataset, row_id) AS survives
FROM judged
