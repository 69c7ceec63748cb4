-- uses: sightings
SELECT aphia_id, lng, lat, count(*) AS n FROM sightings GROUP BY ALL
