-- uses: build_sst_field
SELECT yi, xi, lat, lon, count(sst) AS n_months, avg(sst) AS sst_mean FROM build_sst_field GROUP BY ALL
