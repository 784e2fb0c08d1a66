-- The narrowest storage type of every integer column.
SELECT dataset, column_name,
       min(try_cast(value AS BIGINT)) AS min_value,
       max(try_cast(value AS BIGINT)) AS max_value,
       count(row_id) - count(value) AS null_count,
       CASE WHEN null_count > 0 OR count(row_id) = 0 THEN 'unchanged'
            WHEN min_value >= 0 AND max_value <= 255 THEN 'uint8'
            WHEN min_value >= 0 AND max_value <= 65535 THEN 'uint16'
            WHEN min_value >= 0 AND max_value <= 4294967295 THEN 'uint32'
            WHEN min_value >= -128 AND max_value <= 127 THEN 'int8'
            WHEN min_value >= -32768 AND max_value <= 32767 THEN 'int16'
            WHEN min_value >= -2147483648 AND max_value <= 2147483647 THEN 'int32'
            ELSE 'int64' END AS storage_type
FROM $archive_cells
WHERE data_type = 'BIGINT'
GROUP BY dataset, column_name
