-- uses: curate_species, density_backdrop
SELECT 'species' AS section, list_pos AS pos, aphia_id, scientific_name, display_group,
       NULL::DOUBLE AS lng, NULL::DOUBLE AS lat, records_total AS n
FROM curate_species
UNION ALL BY NAME
SELECT 'density' AS section, * FROM density_backdrop
