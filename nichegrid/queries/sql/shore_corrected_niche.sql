-- uses: nearest_ocean_cell
SELECT aphia_id, sum(n)::BIGINT AS n_records,
       sum(if(cell.sst_mean IS NULL, 0, n))::BIGINT AS ocean_records,
       sum(if(shore.sst_mean IS NULL, 0, n))::BIGINT AS shore_records,
       sum(n * cell.sst_mean) / ocean_records AS sst_mean,
       sum(n * coalesce(cell.sst_mean, shore.sst_mean)) / (ocean_records + shore_records) AS corrected_sst_mean
FROM sampled_footprints cell LEFT JOIN (SELECT * FROM nearest_ocean_cell WHERE n_steps <= 2) shore USING (yi, xi)
GROUP BY aphia_id
