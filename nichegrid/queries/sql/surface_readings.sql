-- Every element of the undamaged surface blocks; sst is null unless it is finite.
WITH elements AS (
    SELECT block_id, file_key, lat AS lats, lon AS lons, unnest(sst) AS reading, generate_subscripts(sst, 1) - 1 AS pos
    FROM sst_blocks WHERE coalesce(zlev, 0) = 0 AND len(sst) = len(lat) * len(lon)
)
SELECT block_id, pos::INTEGER AS pos, file_key, lats[pos // len(lons) + 1]::DOUBLE AS lat,
       lons[pos % len(lons) + 1]::DOUBLE AS east, if(east > 180, east - 360, east) AS lon,
       CASE WHEN isfinite(reading) THEN reading::DOUBLE END AS sst
FROM elements
