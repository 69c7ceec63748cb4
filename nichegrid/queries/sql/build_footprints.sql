-- uses: listed_sightings
SELECT aphia_id, lng, lat, count(*) AS n FROM listed_sightings GROUP BY ALL
