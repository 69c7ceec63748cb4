WITH pages AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON -> '$.results' END AS results FROM checklist_pages
), latest AS (
    SELECT * FROM pages WHERE json_type(results) = 'ARRAY'
    QUALIFY page_id = max(page_id) OVER (PARTITION BY taxon, page_offset)
), entries AS (
    SELECT taxon, page_offset, unnest(results::JSON[]) AS entry, generate_subscripts(results::JSON[], 1) AS place
    FROM latest
)
SELECT taxon,
       row_number() OVER (PARTITION BY taxon ORDER BY page_offset, place) - 1 AS pos,
       (entry ->> 'taxonID')::BIGINT AS aphia_id,
       entry ->> 'scientificName' AS scientific_name,
       entry ->> 'taxonRank' AS taxon_rank,
       entry ->> 'taxonomicStatus' AS taxonomic_status,
       (entry ->> 'is_marine')::BOOLEAN AS is_marine,
       (entry ->> 'is_brackish')::BOOLEAN AS is_brackish,
       (entry ->> 'records')::BIGINT AS records,
       entry ->> 'phylum' AS phylum_name,
       entry ->> 'class' AS class_name,
       entry ->> 'order' AS order_name,
       entry ->> 'family' AS family_name
FROM entries
