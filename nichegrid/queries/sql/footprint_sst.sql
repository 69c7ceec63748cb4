-- uses: sampled_footprints, curate_species
SELECT * FROM sampled_footprints SEMI JOIN curate_species USING (aphia_id)
