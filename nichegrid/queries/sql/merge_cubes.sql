-- uses: sightings
SELECT aphia_id, lng, lat, year, month, count(*) AS n, count(DISTINCT year(load_day)) AS n_batches
FROM sightings GROUP BY ALL
