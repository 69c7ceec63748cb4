-- uses: located_cells, build_sst_field
SELECT aphia_id, lng, lat, n, yi, xi, n_months, sst_mean, sst_min, sst_max
FROM all_footprints JOIN located_cells USING (lng, lat) JOIN (
    SELECT yi, xi, count(sst) AS n_months, avg(sst) AS sst_mean, min(sst) AS sst_min, max(sst) AS sst_max
    FROM build_sst_field GROUP BY ALL
) USING (yi, xi)
