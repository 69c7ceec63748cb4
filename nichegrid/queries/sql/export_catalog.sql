-- uses: published_species, annual_counts, species_sst_series
SELECT species_id, (row_number() OVER (PARTITION BY species_id ORDER BY ym) - 1)::INTEGER AS slot,
       series.aphia_id, ym, printf('%.1f', sst)::DOUBLE AS sst, annual.n AS year_count,
       (SELECT count(DISTINCT (lng, lat)) FROM build_footprints) AS cell_universe
FROM species_sst_series series JOIN published_species USING (aphia_id)
LEFT JOIN annual_counts annual ON annual.aphia_id = series.aphia_id AND annual.year = ym[:4]::INTEGER
