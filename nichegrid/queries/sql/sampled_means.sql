-- uses: month_files, surface_readings
SELECT ym, lat, lon, CASE WHEN avg(sst) BETWEEN -2.5 AND 40 THEN avg(sst) END AS sst
FROM surface_readings JOIN month_files USING (file_key) WHERE sampled GROUP BY ALL
