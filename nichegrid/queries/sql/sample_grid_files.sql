-- uses: month_files, surface_readings
WITH plan AS (
    SELECT ym, count(file_key) AS n_listed, count(*) FILTER (sampled) AS n_sampled,
           count(*) FILTER (sampled AND file_key IN (SELECT file_key FROM surface_readings)) AS n_fetched,
           coalesce(string_agg(file_key, ',' ORDER BY file_key) FILTER (sampled), '') AS sampled_keys
    FROM requested_months LEFT JOIN month_files USING (ym) GROUP BY ym
)
SELECT *, if(n_fetched > 0, row_number() OVER (PARTITION BY n_fetched > 0 ORDER BY ym) - 1, NULL)::INTEGER AS slot
FROM plan
