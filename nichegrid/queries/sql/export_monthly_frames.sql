-- uses: published_species, monthly_cells
WITH entries AS (
    SELECT species_id, ym, lng, lat, n,
           row_number() OVER (PARTITION BY species_id, ym ORDER BY n DESC, lng, lat) - 1 AS pos,
           min([lng, lat]) OVER (PARTITION BY species_id, ym) AS smallest_cell
    FROM monthly_cells JOIN published_species USING (aphia_id)
), visits AS (
    SELECT *, row_number() OVER (ORDER BY smallest_cell, string_split(ym, '-')::INTEGER[], pos) AS visit FROM entries
), first_visits AS (
    SELECT *, min(visit) OVER (PARTITION BY species_id, lng, lat) AS first_visit FROM visits
)
SELECT species_id, ym, pos, dense_rank() OVER (PARTITION BY species_id ORDER BY first_visit) - 1 AS cell_id, lng, lat, n
FROM first_visits
