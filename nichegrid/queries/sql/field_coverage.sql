-- uses: mean_field
SELECT ym, count(sst) AS measured_cells, count(sst_mean) - count(sst) AS missing_cells,
       sum(if(sst IS NULL, 0, area)) / sum(area) FILTER (sst_mean IS NOT NULL) AS measured_area_share,
       sum(sst * area) / sum(area) FILTER (sst IS NOT NULL) AS sst
FROM build_sst_field JOIN (SELECT yi, xi, sst_mean, cos(radians(lat)) AS area FROM mean_field) USING (yi, xi)
GROUP BY ym
