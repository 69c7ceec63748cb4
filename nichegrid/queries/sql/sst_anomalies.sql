-- uses: build_sst_field
SELECT ym, yi, xi, avg(sst) OVER season AS normal, count(*) OVER season AS n_years, sst - normal AS anomaly,
       anomaly - 1 > 1e-9 AS is_warm
FROM build_sst_field WHERE sst IS NOT NULL WINDOW season AS (PARTITION BY yi, xi, ym[6:])
