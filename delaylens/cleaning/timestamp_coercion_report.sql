-- What parsing keeps and loses in every time column.
SELECT dataset, column_name,
       count(row_id) - count(value) AS missing_before,
       count(usable) AS parsed,
       count(value) - count(usable) AS became_null,
       min(usable)::TIMESTAMP AS earliest,
       max(usable)::TIMESTAMP AS latest
FROM $archive_cells
WHERE is_time
GROUP BY dataset, column_name
