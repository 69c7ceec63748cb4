-- uses: sampled_footprints
SELECT *, (sum(n) OVER (PARTITION BY band))::BIGINT AS n_all,
       (n / sum(n) OVER (PARTITION BY aphia_id)) / (sum(n) OVER (PARTITION BY band) / sum(n) OVER ()) AS preference
FROM (
    SELECT aphia_id, floor(sst_mean)::INTEGER AS band, sum(n)::BIGINT AS n
    FROM sampled_footprints WHERE sst_mean IS NOT NULL GROUP BY ALL
)
