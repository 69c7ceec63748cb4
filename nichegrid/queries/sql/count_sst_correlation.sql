-- uses: species_sst_series, monthly_cells
WITH pairs AS (
    SELECT aphia_id, ym, sst, CASE WHEN sst IS NOT NULL THEN coalesce(sum(n), 0) END AS n
    FROM species_sst_series SEMI JOIN curate_species USING (aphia_id) LEFT JOIN monthly_cells USING (aphia_id, ym)
    GROUP BY aphia_id, ym, sst
)
SELECT aphia_id, count(sst) AS n_months, coalesce(sum(n), 0)::BIGINT AS n_records,
       if(count(sst) >= 3 AND min(n) < max(n) AND max(sst) - min(sst) >= 1e-6, corr(sst, n), NULL) AS correlation
FROM pairs GROUP BY aphia_id
