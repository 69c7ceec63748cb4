-- uses: sightings, curate_species, resolve_synonyms
WITH named AS (
    SELECT lng, lat, list_pos IS NOT NULL AS listed, if(listed, aphia_id, final_id) AS name
    FROM sightings LEFT JOIN resolve_synonyms USING (aphia_id) LEFT JOIN curate_species USING (aphia_id)
)
SELECT name AS aphia_id, lng, lat, count(*) AS n, count(*) FILTER (NOT listed) AS n_synonym
FROM named WHERE name IN (SELECT aphia_id FROM curate_species) GROUP BY ALL
