-- uses: thermal_niche
WITH communities AS (
    SELECT yi, xi, year, count(*) AS n_taxa, avg(sst_mean) AS community_sst
    FROM (SELECT DISTINCT aphia_id, yi, xi, year FROM sightings JOIN located_cells USING (lng, lat))
    JOIN thermal_niche USING (aphia_id) WHERE ocean_cells > 0 GROUP BY ALL
)
SELECT *, community_sst - sst AS bias
FROM communities JOIN (
    SELECT yi, xi, ym[:4]::INTEGER AS year, avg(sst) AS sst FROM build_sst_field WHERE sst IS NOT NULL GROUP BY ALL
) USING (yi, xi, year)
