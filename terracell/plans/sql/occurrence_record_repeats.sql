-- Record keys held by more than one result row, with distinct pages and distinct field combinations.
WITH recs AS (SELECT p.page_id, unnest(p.results) AS r FROM occurrence_pages p)
SELECT struct_extract(r, 'key') AS "key",
       count(*) AS copies,
       count(DISTINCT page_id) AS pages,
       count(DISTINCT struct_pack(
           a := struct_extract(r, 'taxon_key'), b := struct_extract(r, 'event_date'), c := struct_extract(r, 'year'),
           d := struct_extract(r, 'state_province'), e := struct_extract(r, 'country_code'),
           f := struct_extract(r, 'decimal_latitude'), g := struct_extract(r, 'decimal_longitude'),
           h := struct_extract(r, 'coordinate_uncertainty_m'), i := struct_extract(r, 'basis_of_record'))) AS variants
FROM recs
GROUP BY 1
HAVING count(*) > 1
