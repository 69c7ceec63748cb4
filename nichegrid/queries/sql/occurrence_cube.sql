-- uses: sightings
SELECT aphia_id, lng, lat, year, month, count(*) AS n FROM sightings GROUP BY ALL
