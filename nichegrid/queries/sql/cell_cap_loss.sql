-- uses: all_footprints
SELECT aphia_id, count(*) AS n_cells, count(*) FILTER (NOT kept) AS cells_lost,
       sum(if(kept, 0, n))::BIGINT AS records_lost, min(n) FILTER (kept) AS cutoff_n,
       count(DISTINCT square) - count(DISTINCT square) FILTER (kept) AS squares_lost
FROM (
    SELECT *, [floor(lng), floor(lat)] AS square,
           row_number() OVER (PARTITION BY aphia_id ORDER BY n DESC, lng, lat) <= 1500 AS kept
    FROM all_footprints
) GROUP BY aphia_id
