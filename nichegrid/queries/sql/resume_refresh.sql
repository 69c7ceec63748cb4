-- uses: published_species, species_sst_series
WITH runs(run_no, last_month, failed_stage) AS (VALUES (1, '2017-12', 'field'), (2, '2018-12', NULL)),
cell_means AS (
    SELECT run_no, yi, xi, avg(sst) AS sst FROM build_sst_field JOIN runs ON ym <= last_month GROUP BY ALL
), means AS (
    SELECT run_no, aphia_id, sum(n * sst) / sum(n) FILTER (sst IS NOT NULL) AS mean
    FROM sampled_footprints JOIN cell_means USING (yi, xi) GROUP BY ALL
), series AS (
    SELECT run_no, failed_stage, aphia_id, count(*)::INTEGER AS n_months, max(sst) - min(sst) AS amplitude
    FROM species_sst_series JOIN runs ON ym <= last_month GROUP BY ALL
)
SELECT run_no, aphia_id, species_id, cell_count, n_months, printf('%.1f', mean)::DOUBLE AS sst_mean,
       printf('%.1f', amplitude)::DOUBLE AS sst_amp, failed_stage
FROM published_species JOIN means USING (aphia_id) JOIN series USING (run_no, aphia_id)
