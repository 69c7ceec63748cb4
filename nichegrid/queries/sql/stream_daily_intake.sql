-- uses: records
SELECT load_day, dataset_id, count(DISTINCT record_id) AS n_records,
       count(DISTINCT record_id) FILTER (usable) AS n_usable,
       count(DISTINCT record_id) FILTER (usable AND year < year(load_day)) AS n_backfill
FROM records GROUP BY ALL
