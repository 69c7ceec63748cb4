-- uses: published_species, monthly_cells, density_backdrop, build_sst_field
SELECT (SELECT count(*) FROM curate_species) AS curated_species,
       (SELECT count(*) FROM published_species) AS published_species,
       (SELECT count(*) FROM curate_species ANTI JOIN build_footprints USING (aphia_id)) AS species_without_cells,
       (SELECT count(*) FROM build_footprints) AS footprint_rows,
       (SELECT count(*) FROM listed_sightings) AS footprint_records,
       (SELECT count(DISTINCT (lng, lat)) FROM build_footprints) AS cell_universe,
       (SELECT count(DISTINCT aphia_id) FROM monthly_cells) AS species_with_frames,
       (SELECT count(*) FROM density_backdrop) AS density_rows,
       (SELECT count(DISTINCT ym) FROM build_sst_field) AS field_months,
       (SELECT count(sst) FROM build_sst_field GROUP BY ym ORDER BY ym LIMIT 1) AS first_month_ocean_cells
