-- uses: sightings, curate_species
SELECT * FROM sightings WHERE aphia_id IN (SELECT aphia_id FROM curate_species)
