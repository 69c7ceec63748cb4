-- uses: species_sst_series
WITH knots AS (
    SELECT aphia_id, sst_mean AS value,
           (sum(n) OVER (PARTITION BY aphia_id ORDER BY sst_mean, lng, lat) - n / 2)
               / sum(n) OVER (PARTITION BY aphia_id) AS share
    FROM sampled_footprints WHERE sst_mean IS NOT NULL
), segments AS (
    SELECT *, lead(value) OVER along AS next_value, lead(share) OVER along AS next_share,
           row_number() OVER along = 1 AS is_first
    FROM knots WINDOW along AS (PARTITION BY aphia_id ORDER BY share)
), quantiles AS (
    SELECT aphia_id, q, value + coalesce((next_value - value) * greatest(q - share, 0) / (next_share - share), 0) AS sst
    FROM segments, (VALUES (0.1::DOUBLE), (0.9::DOUBLE)) wanted(q)
    WHERE (share <= q OR is_first) AND (next_share > q OR next_share IS NULL)
)
SELECT aphia_id, count(sst_mean) AS ocean_cells, sum(n * sst_mean) / sum(n) FILTER (sst_mean IS NOT NULL) AS sst_mean,
       (SELECT sst FROM quantiles q WHERE q.aphia_id = f.aphia_id AND q.q < 0.5) AS sst_p10,
       (SELECT sst FROM quantiles q WHERE q.aphia_id = f.aphia_id AND q.q > 0.5) AS sst_p90,
       (SELECT max(sst) - min(sst) FROM species_sst_series s WHERE s.aphia_id = f.aphia_id) AS sst_amp
FROM sampled_footprints f GROUP BY aphia_id
