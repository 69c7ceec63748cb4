-- uses: all_footprints, lat_axis, lon_axis
-- The grid cell nearest to each occupied 0.1-degree cell.
-- Absurd coordinates are limited so that differences still differ.
WITH grid_rows AS (
    SELECT cell.lat, first(yi ORDER BY abs(least(cell.lat, 1e6) - lat_axis.lat), yi) AS yi
    FROM (SELECT DISTINCT lat FROM all_footprints) cell, lat_axis GROUP BY cell.lat
), grid_columns AS (
    SELECT lng, first(xi ORDER BY abs(least(lng, 1e6) - lon), xi) AS xi
    FROM (SELECT DISTINCT lng FROM all_footprints), lon_axis GROUP BY lng
)
SELECT DISTINCT lng, lat, yi, xi FROM all_footprints JOIN grid_rows USING (lat) JOIN grid_columns USING (lng)
