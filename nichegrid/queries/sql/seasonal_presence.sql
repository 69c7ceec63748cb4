-- uses: species_sst_series, curate_species
WITH seen AS (
    SELECT aphia_id, month, count(*) AS n,
           (n / sum(n) OVER (PARTITION BY aphia_id)) / (sum(n) OVER (PARTITION BY month) / sum(n) OVER ()) AS presence
    FROM sightings WHERE year BETWEEN 2015 AND 2018 AND month BETWEEN 1 AND 12 GROUP BY aphia_id, month
), normals AS (
    SELECT aphia_id, ym[6:]::INTEGER AS month, avg(sst) AS sst_normal FROM species_sst_series GROUP BY ALL
)
SELECT aphia_id, month, coalesce(n, 0) AS n_records,
       CASE WHEN month IN (SELECT month FROM seen) THEN coalesce(presence, 0) END AS presence, sst_normal
FROM normals FULL JOIN seen USING (aphia_id, month) WHERE aphia_id IN (SELECT aphia_id FROM curate_species)
