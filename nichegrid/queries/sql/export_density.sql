-- uses: density_backdrop, mean_field
WITH located AS (
    SELECT *, min(pos) OVER (PARTITION BY lng, lat) AS first_pos,
           (SELECT yi FROM lat_axis ORDER BY abs(lat_axis.lat - centre.lat), yi LIMIT 1) AS yi,
           (SELECT xi FROM lon_axis ORDER BY abs(lon_axis.lon - centre.lng), xi LIMIT 1) AS xi
    FROM density_backdrop centre
)
SELECT pos, dense_rank() OVER (ORDER BY first_pos) - 1 AS cell_id, lng, located.lat, n,
       printf('%.1f', sst_mean)::DOUBLE AS sst
FROM located JOIN mean_field USING (yi, xi)
