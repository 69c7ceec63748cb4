-- uses: build_footprints
SELECT aphia_id, level::INTEGER AS zoom_out, floor((round(lng * 10) + 1800) / 2 ** level)::INTEGER AS block_x,
       floor((round(lat * 10) + 900) / 2 ** level)::INTEGER AS block_y, count(*) AS n_cells, sum(n)::BIGINT AS n
FROM build_footprints, generate_series(1, 7) levels(level) GROUP BY ALL
