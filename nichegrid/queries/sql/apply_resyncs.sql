-- uses: all_footprints
WITH resynced AS (
    SELECT * FROM occurrences ANTI JOIN occurrence_resyncs USING (dataset_id)
    UNION ALL
    SELECT * FROM occurrence_resyncs QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY dataset_id)
), rebuilt AS (
    SELECT interpreted.aphiaid AS aphia_id, round(interpreted.decimalLongitude * 10) / 10 + 0 AS lng,
           round(interpreted.decimalLatitude * 10) / 10 + 0 AS lat, count(*) AS n
    FROM resynced WHERE dropped IS NOT TRUE AND aphia_id IS NOT NULL AND isfinite(lng) AND isfinite(lat)
    GROUP BY ALL
)
SELECT aphia_id, lng, lat, coalesce(all_footprints.n, 0) AS n_before, coalesce(rebuilt.n, 0) AS n_after,
       CASE WHEN n_before = 0 THEN 'insert' WHEN n_after = 0 THEN 'delete' ELSE 'update' END AS action
FROM all_footprints FULL JOIN rebuilt USING (aphia_id, lng, lat) WHERE n_before <> n_after
