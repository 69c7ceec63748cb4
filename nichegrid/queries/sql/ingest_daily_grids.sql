-- uses: surface_readings
SELECT block_id, pos, file_key, grid_day, lat, lon, sst
FROM surface_readings JOIN (
    SELECT file_key, try_strptime(regexp_extract(file_key, '([0-9]{8})[^/]*$', 1), '%Y%m%d')::DATE AS grid_day
    FROM sst_files WHERE ends_with(file_key, '.nc')
) USING (file_key)
WHERE sst IS NOT NULL
