-- uses: published_species, annual_counts, monthly_cells, thermal_niche
SELECT aphia_id, species_id, scientific_name, display_group, phylum_name, class_name, order_name, family_name,
       records_total AS sighting_count, cell_count, first_year, last_year,
       aphia_id IN (SELECT aphia_id FROM monthly_cells) AS has_monthly,
       printf('%.1f', sst_mean)::DOUBLE AS sst_mean, printf('%.1f', sst_p10)::DOUBLE AS sst_p10,
       printf('%.1f', sst_p90)::DOUBLE AS sst_p90, printf('%.1f', sst_amp)::DOUBLE AS sst_amp
FROM published_species JOIN thermal_niche USING (aphia_id) LEFT JOIN (
    SELECT aphia_id, min(year) AS first_year, max(year) AS last_year FROM annual_counts WHERE year <= 2018 GROUP BY ALL
) USING (aphia_id)
