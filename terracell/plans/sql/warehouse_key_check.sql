-- NULL and repeated key values of the grid snapshot, the places and the gazetteer.
WITH keys AS (
    SELECT 'warehouse_grid' AS table_name, 'grid_id' AS key_column, grid_id::VARCHAR AS k FROM warehouse_grid
    UNION ALL SELECT 'places', 'place_id', place_id::VARCHAR FROM places
    UNION ALL SELECT 'gazetteer', 'query', query FROM gazetteer
), per AS (
    SELECT table_name, key_column, k, count(*) AS n FROM keys GROUP BY 1, 2, 3
)
SELECT table_name, key_column,
       coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS null_keys,
       count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS repeated_values,
       coalesce(sum(n) FILTER (WHERE k IS NOT NULL AND n > 1), 0) AS repeated_rows
FROM per
GROUP BY 1, 2
