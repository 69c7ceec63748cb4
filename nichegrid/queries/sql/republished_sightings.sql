-- uses: sightings
SELECT min(record_id) AS first_record_id, aphia_id, raw_lng + 0 AS lng, raw_lat + 0 AS lat, year, month, day,
       count(DISTINCT dataset_id) AS n_datasets, count(*) AS n_rows
FROM sightings WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
GROUP BY ALL HAVING n_datasets >= 2
