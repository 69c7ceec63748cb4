-- uses: all_footprints
WITH cells AS (
    SELECT *, coalesce(lead(lng) OVER (PARTITION BY aphia_id ORDER BY lng),
                       min(lng) OVER (PARTITION BY aphia_id) + 360) - lng AS gap
    FROM all_footprints WHERE abs(lng) <= 180 AND abs(lat) <= 90
)
SELECT aphia_id, count(*) AS n_cells, min(lng) AS west, max(lng) AS east, min(lat) AS south, max(lat) AS north,
       360 - max(gap) AS lng_span,
       6371 * 6371 * radians(0.1) * sum(sin(radians(least(lat + 0.05, 90))) - sin(radians(greatest(lat - 0.05, -90))))
           AS area_km2
FROM cells GROUP BY aphia_id
