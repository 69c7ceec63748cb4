-- uses: sightings
SELECT depth::INTEGER AS depth, if(depth >= 1, phylum_name, NULL) AS phylum_name,
       if(depth >= 2, class_name, NULL) AS class_name, if(depth >= 3, order_name, NULL) AS order_name,
       if(depth >= 4, family_name, NULL) AS family_name,
       count(*) AS n_records, count(DISTINCT aphia_id) AS n_taxa, count(DISTINCT (lng, lat)) AS n_cells
FROM sightings LEFT JOIN taxa USING (aphia_id), generate_series(0, 4) depths(depth) GROUP BY 1, 2, 3, 4, 5
