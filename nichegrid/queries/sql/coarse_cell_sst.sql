-- uses: build_sst_field
SELECT ym, least(floor((lon + 180) / 11.25), 31) * 11.25 - 174.375 AS lng,
       least(floor((field.lat + 90) / 5.625), 31) * 5.625 - 87.1875 AS lat,
       count(*) AS n_cells, count(sst) AS ocean_cells,
       sum(sst * cos(radians(field.lat))) / sum(cos(radians(field.lat))) FILTER (sst IS NOT NULL) AS sst
FROM build_sst_field field GROUP BY 1, 2, 3
