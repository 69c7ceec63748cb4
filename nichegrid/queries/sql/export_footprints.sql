-- uses: published_species
SELECT species_id, row_number() OVER (PARTITION BY species_id ORDER BY n DESC, lng, lat) - 1 AS pos,
       'footprints/' || species_id || '.json' AS path, lng, lat, n
FROM build_footprints JOIN published_species USING (aphia_id)
