-- Share of temperature readings masked (sentinel or outside 10..60) per cell and year, across all sources.
WITH v AS (
    SELECT grid_id, "year",
           CASE WHEN regexp_full_match(trim(lst_celsius), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(lst_celsius) AS DOUBLE) END AS lst
    FROM env_panel
    WHERE grid_id IS NOT NULL AND "year" IS NOT NULL
)
SELECT grid_id, "year", count(*) AS "rows",
       count(*) FILTER (WHERE lst = -999 OR lst < 10 OR lst > 60) AS masked,
       count(*) FILTER (WHERE lst IS NULL) AS missing,
       (count(*) FILTER (WHERE lst = -999 OR lst < 10 OR lst > 60))::DOUBLE / count(*) AS masked_share
FROM v
GROUP BY 1, 2
