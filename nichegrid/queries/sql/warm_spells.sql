-- uses: sst_anomalies
WITH warm AS (
    SELECT *, (ym || '-01')::DATE AS first_day FROM sst_anomalies WHERE is_warm
), marked AS (
    SELECT *, lag(first_day) OVER (PARTITION BY yi, xi ORDER BY ym)
                  IS DISTINCT FROM first_day - INTERVAL 1 MONTH AS begins
    FROM warm
)
SELECT yi, xi, min(ym) AS start_ym, max(ym) AS end_ym, count(*) AS n_months, max(anomaly) AS peak_anomaly,
       sum(anomaly) AS degree_months
FROM (SELECT *, count_if(begins) OVER (PARTITION BY yi, xi ORDER BY ym) AS spell FROM marked) GROUP BY yi, xi, spell
