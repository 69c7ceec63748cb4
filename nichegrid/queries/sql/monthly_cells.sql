-- uses: listed_sightings
SELECT aphia_id, printf('%d-%02d', year, month) AS ym, lng, lat, count(*) AS n
FROM listed_sightings WHERE year >= 2015 AND month BETWEEN 1 AND 12 GROUP BY ALL
