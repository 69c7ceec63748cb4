-- uses: sampled_footprints
SELECT aphia_id, ym, coalesce(sum(n) FILTER (sst IS NOT NULL), 0)::BIGINT AS weight,
       sum(n * sst) / sum(n) FILTER (sst IS NOT NULL) AS sst
FROM sampled_footprints JOIN build_sst_field USING (yi, xi) GROUP BY ALL
