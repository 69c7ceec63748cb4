-- uses: mean_field, sampled_footprints
WITH nearest AS (
    SELECT land.yi, land.xi, ocean.yi AS ocean_yi, ocean.xi AS ocean_xi,
           (abs(land.yi - ocean.yi) + least(abs(land.xi - ocean.xi), width - abs(land.xi - ocean.xi)))::INTEGER
               AS n_steps,
           ocean.sst_mean
    FROM (SELECT *, (SELECT count(*) FROM lon_axis) AS width FROM mean_field WHERE sst_mean IS NULL) land
    LEFT JOIN mean_field ocean ON ocean.sst_mean IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY land.yi, land.xi ORDER BY n_steps, ocean.yi, ocean.xi) = 1
)
SELECT nearest.*, coalesce(sum(n), 0)::BIGINT AS n_records
FROM nearest LEFT JOIN sampled_footprints USING (yi, xi) GROUP BY ALL
