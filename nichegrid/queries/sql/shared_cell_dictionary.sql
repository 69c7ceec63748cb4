-- uses: all_footprints
WITH visits AS (SELECT *, row_number() OVER (ORDER BY aphia_id, n DESC, lng, lat) AS visit FROM all_footprints)
SELECT lng, lat, row_number() OVER (ORDER BY min(visit)) - 1 AS cell_id, min(aphia_id) AS first_aphia_id,
       count(*) AS n_taxa
FROM visits GROUP BY lng, lat
