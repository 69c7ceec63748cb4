-- uses: sampled_footprints
WITH ranked AS (
    SELECT aphia_id, sst_mean, count(*) OVER (PARTITION BY aphia_id) AS total,
           row_number() OVER (PARTITION BY aphia_id ORDER BY sst_mean) AS place
    FROM sightings JOIN sampled_footprints USING (aphia_id, lng, lat) WHERE sst_mean IS NOT NULL
)
SELECT aphia_id, count(*) AS n_records,
       min(sst_mean) FILTER (place >= 0.1::DOUBLE * total) AS sst_p10,
       min(sst_mean) FILTER (place >= 0.5::DOUBLE * total) AS sst_p50,
       min(sst_mean) FILTER (place >= 0.9::DOUBLE * total) AS sst_p90
FROM ranked GROUP BY aphia_id
