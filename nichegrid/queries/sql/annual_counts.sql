-- uses: listed_sightings
SELECT aphia_id, year, count(*) AS n FROM listed_sightings WHERE year >= 2015 GROUP BY ALL
