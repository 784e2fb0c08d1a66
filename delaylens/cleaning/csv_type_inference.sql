-- The first type that fits all values of each column.
SELECT dataset, column_name, ordinal,
       CASE WHEN count(value) = 0 THEN 'float'
            WHEN count(value) = count(try_cast(value AS BIGINT)) FILTER (regexp_full_match(value, ' *[+-]?[0-9]+ *'))
                THEN 'integer'
            WHEN bool_and(regexp_full_match(value, ' *[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?|inf|infinity) *', 'i'))
                THEN 'float'
            WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
            ELSE 'text' END AS inferred_type
FROM $archive_cells
GROUP BY dataset, column_name, ordinal
