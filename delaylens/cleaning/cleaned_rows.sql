-- Every row that survives cleaning, as a map from the names of the remaining columns to their text.
SELECT dataset, map_from_entries(list((column_name, usable))) AS cells
FROM $cleaned_cells
WHERE survives AND action <> 'dropped'
GROUP BY dataset, row_id
