-- uses: located_cells, ingest_daily_grids
WITH dated AS (
    SELECT DISTINCT record_id, aphia_id, yi, xi, try_cast(year || '-' || month || '-' || day AS DATE) AS seen_on
    FROM sightings JOIN located_cells USING (lng, lat) WHERE year BETWEEN 2015 AND 2018 AND seen_on IS NOT NULL
), days AS (
    SELECT yi, xi, grid_day, avg(sst) AS sst
    FROM ingest_daily_grids JOIN lat_axis USING (lat) JOIN lon_axis USING (lon)
    WHERE sst BETWEEN -2.5 AND 40 GROUP BY ALL
)
SELECT record_id, aphia_id, seen_on, max(grid_day) AS grid_day, arg_max(sst, grid_day) AS sst
FROM dated LEFT JOIN days ON days.yi = dated.yi AND days.xi = dated.xi AND grid_day BETWEEN seen_on - 7 AND seen_on
GROUP BY ALL
