-- uses: sampled_means
WITH earlier AS (
    SELECT file_key FROM month_files WHERE modified_at < TIMESTAMPTZ '2018-07-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY ym ORDER BY file_key) % 3 = 1
), months AS (
    SELECT ym, bool_or(sampled <> (file_key IN (SELECT file_key FROM earlier))) AS rewritten
    FROM month_files GROUP BY ym
)
SELECT ym, lat, lon, sst, rewritten FROM sampled_means JOIN months USING (ym) WHERE sst IS NOT NULL
