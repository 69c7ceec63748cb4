-- uses: located_cells, build_sst_field
SELECT aphia_id, year, count(*) AS n_records, count(sst) AS n_matched, avg(sst) AS sst_mean, min(sst) AS sst_min,
       max(sst) AS sst_max
FROM (SELECT *, printf('%d-%02d', year, month) AS ym FROM sightings JOIN located_cells USING (lng, lat))
LEFT JOIN build_sst_field USING (ym, yi, xi)
WHERE year BETWEEN 2015 AND 2018 AND month BETWEEN 1 AND 12 GROUP BY ALL
