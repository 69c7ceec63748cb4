-- uses: sightings
SELECT dataset_id, count(*) AS n_records, count(DISTINCT aphia_id) AS n_taxa,
       count(DISTINCT (aphia_id, lng, lat)) AS n_cells,
       count(DISTINCT aphia_id) FILTER (taxon_sources = 1) AS sole_taxa,
       count(DISTINCT (aphia_id, lng, lat)) FILTER (cell_sources = 1) AS sole_cells
FROM (
    SELECT *, count(DISTINCT dataset_id) OVER (PARTITION BY aphia_id) AS taxon_sources,
           count(DISTINCT dataset_id) OVER (PARTITION BY aphia_id, lng, lat) AS cell_sources
    FROM sightings
) GROUP BY dataset_id
