-- Occurrence records of tracked taxa inside the study box and years, passing the state rule, observed by humans.
WITH recs AS (
    SELECT p.page_id, p.taxon_key AS page_taxon_key, unnest(p.results) AS r
    FROM occurrence_pages p
)
SELECT recs.page_id,
       struct_extract(r, 'key') AS raw_id,
       split_part(coalesce(struct_extract(r, 'event_date'), ''), 'T', 1) AS event_date,
       t.species,
       struct_extract(r, 'decimal_latitude') AS latitude,
       struct_extract(r, 'decimal_longitude') AS longitude,
       struct_extract(r, 'basis_of_record') AS basis_of_record,
       'GBIF/iNaturalist' AS source
FROM recs JOIN taxa t ON t.taxon_key = recs.page_taxon_key
WHERE struct_extract(r, 'decimal_latitude') IS NOT NULL
  AND struct_extract(r, 'decimal_longitude') IS NOT NULL
  AND struct_extract(r, 'decimal_longitude') BETWEEN 74.8 AND 77.5
  AND struct_extract(r, 'decimal_latitude') BETWEEN 8.1 AND 12.8
  AND struct_extract(r, 'year') BETWEEN 2018 AND 2024
  AND (lower(coalesce(struct_extract(r, 'state_province'), '')) LIKE '%kerala%'
       OR NOT (lower(coalesce(struct_extract(r, 'state_province'), '')) LIKE '%tamil%'
               OR lower(coalesce(struct_extract(r, 'state_province'), '')) LIKE '%karnataka%'))
  AND struct_extract(r, 'basis_of_record') = 'HUMAN_OBSERVATION'
