-- uses: build_footprints
SELECT *, row_number() OVER (ORDER BY list_pos) - 1 AS species_id
FROM curate_species JOIN (SELECT aphia_id, count(*) AS cell_count FROM build_footprints GROUP BY ALL) USING (aphia_id)
