-- uses: sightings
WITH occupied AS (SELECT DISTINCT aphia_id, lng, lat, year, true AS present FROM sightings WHERE year < 9999)
SELECT aphia_id, year, count(*) FILTER (now.present AND earlier.present) AS kept,
       count(*) FILTER (earlier.present IS NULL) AS gained, count(*) FILTER (now.present IS NULL) AS lost,
       (gained + lost) / count(*) AS turnover
FROM occupied now FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM occupied) earlier USING (aphia_id, lng, lat, year)
WHERE year BETWEEN 2016 AND 2018 GROUP BY aphia_id, year
