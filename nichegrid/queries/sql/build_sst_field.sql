-- uses: lat_axis, lon_axis
SELECT ym, yi, xi, lat, lon, sst
FROM (SELECT * FROM (SELECT DISTINCT ym FROM sampled_means), lat_axis, lon_axis)
LEFT JOIN sampled_means USING (ym, lat, lon)
