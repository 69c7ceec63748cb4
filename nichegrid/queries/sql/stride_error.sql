-- uses: build_sst_field, stream_monthly_field
WITH compared AS (
    SELECT ym, sampled.sst - whole.sst AS error, whole.sst IS NOT NULL AND sampled.sst IS NULL AS missed
    FROM build_sst_field sampled FULL JOIN stream_monthly_field whole USING (ym, lat, lon)
)
SELECT ym, count(error) AS n_cells, avg(error) AS bias, sqrt(avg(error * error)) AS rmse, max(abs(error)) AS max_abs,
       count(*) FILTER (abs(error) > 0.1) AS n_over, count(*) FILTER (missed) AS n_missed
FROM compared WHERE ym IN (SELECT ym FROM build_sst_field) GROUP BY ym
