-- Months each cell lacks in each source file, against the months that source covers.
WITH d AS (
    SELECT source, grid_id,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?')
                THEN date_trunc('month', try_strptime(substr(date, 1, 10), '%Y-%m-%d'))::DATE END AS m
    FROM env_panel
), src AS (
    SELECT source, coalesce(list(DISTINCT m) FILTER (WHERE m IS NOT NULL), []) AS all_months FROM d GROUP BY 1
), cell AS (
    SELECT source, grid_id, count(*) AS "rows",
           coalesce(list(DISTINCT m) FILTER (WHERE m IS NOT NULL), []) AS have
    FROM d WHERE grid_id IS NOT NULL GROUP BY 1, 2
)
SELECT c.source, c.grid_id, c."rows", len(c.have)::INTEGER AS months_present,
       list_sort(list_filter(s.all_months, lambda x: NOT list_contains(c.have, x))) AS months_missing
FROM cell c JOIN src s USING (source)
