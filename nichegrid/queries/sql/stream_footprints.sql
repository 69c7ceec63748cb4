-- uses: sightings
SELECT aphia_id, lng, lat, count(*) AS n, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM sightings GROUP BY ALL
