-- uses: build_footprints, annual_counts
SELECT aphia_id, 'cells' AS section, row_number() OVER (PARTITION BY aphia_id ORDER BY lng, lat) - 1 AS pos,
       lng, lat, NULL::VARCHAR AS year_key, n
FROM build_footprints
UNION ALL BY NAME
SELECT aphia_id, 'year_counts' AS section, row_number() OVER (PARTITION BY aphia_id ORDER BY year) - 1 AS pos,
       year::VARCHAR AS year_key, n
FROM annual_counts
UNION ALL BY NAME
SELECT aphia_id, 'empty' AS section, 0 AS pos FROM curate_species ANTI JOIN build_footprints USING (aphia_id)
