-- uses: monthly_cells
SELECT aphia_id || '.json' AS file_name, ym, aphia_id, scientific_name, display_group, count(*) AS n_cells,
       sum(n)::BIGINT AS n_records, min(lng) AS first_lng, first(lat ORDER BY lng, lat) AS first_lat
FROM monthly_cells JOIN curate_species USING (aphia_id) GROUP BY ALL
