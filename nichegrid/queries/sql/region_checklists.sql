-- uses: sightings
WITH polygons AS (
    SELECT feature_no, try_cast(parsed -> '$.geometry.coordinates' AS DOUBLE[][][]) AS rings
    FROM (SELECT feature_no, CASE WHEN json_valid(feature) THEN feature::JSON END AS parsed FROM density_features)
    WHERE (parsed ->> '$.geometry.type') = 'Polygon' AND len(rings[1]) > 0
), edges AS (
    SELECT feature_no, ring_no, ring[i][1] AS x1, ring[i][2] AS y1,
           ring[i % len(ring) + 1][2] AS y2, ring[i % len(ring) + 1][1] - x1 AS dx, y2 - y1 AS dy
    FROM (
        SELECT *, generate_subscripts(ring, 1) AS i
        FROM (SELECT feature_no, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_no FROM polygons)
    )
), boxes AS (
    SELECT feature_no, min(x1) - 1 AS west, max(x1) + 1 AS east, min(y1) - 1 AS south, max(y1) + 1 AS north
    FROM edges GROUP BY ALL
), meetings AS (
    SELECT *, least(greatest(((raw_lng - x1) * dx + (raw_lat - y1) * dy) / nullif(dx * dx + dy * dy, 0), 0), 1) AS along
    FROM (SELECT DISTINCT raw_lng, raw_lat FROM sightings)
    JOIN boxes ON raw_lng BETWEEN west AND east AND raw_lat BETWEEN south AND north
    JOIN edges USING (feature_no)
), by_ring AS (
    SELECT feature_no, ring_no, raw_lng, raw_lat,
           count(*) FILTER ((y1 > raw_lat) != (y2 > raw_lat) AND raw_lng < x1 + (raw_lat - y1) / dy * dx) % 2 = 1
               AS inside,
           bool_or(sqrt((raw_lng - x1 - along * dx) ** 2 + (raw_lat - y1 - along * dy) ** 2) <= 1e-9) AS on_edge
    FROM meetings GROUP BY ALL
), held AS (
    SELECT feature_no, raw_lng, raw_lat FROM by_ring GROUP BY ALL
    HAVING bool_or(on_edge) OR bool_and(inside = (ring_no = 1))
)
SELECT feature_no, aphia_id, any_value(scientific_name) AS scientific_name, count(*) AS n_records,
       count(DISTINCT dataset_id) AS n_datasets, count(DISTINCT (lng, lat)) AS n_cells,
       count(*) / any_value(anywhere) AS record_share
FROM (SELECT *, count(*) OVER (PARTITION BY aphia_id) AS anywhere FROM sightings)
JOIN held USING (raw_lng, raw_lat) LEFT JOIN taxa USING (aphia_id)
GROUP BY feature_no, aphia_id
