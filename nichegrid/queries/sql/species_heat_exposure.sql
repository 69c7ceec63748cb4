-- uses: footprint_sst, sst_anomalies
SELECT aphia_id, ym, count(*) AS n_cells, count(*) FILTER (is_warm) AS warm_cells,
       sum(if(is_warm, n, 0)) / sum(n) AS warm_share, sum(n * anomaly) / sum(n) AS anomaly
FROM footprint_sst JOIN sst_anomalies USING (yi, xi) GROUP BY ALL
