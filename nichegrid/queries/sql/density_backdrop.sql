WITH features AS (
    SELECT feature_no, CASE WHEN json_valid(feature) THEN feature::JSON END AS parsed FROM density_features
), outlines AS (
    SELECT feature_no, (parsed ->> '$.properties.n')::BIGINT AS n,
           (parsed ->> '$.geometry.coordinates[0][*][0]')::DOUBLE[] AS lngs,
           (parsed ->> '$.geometry.coordinates[0][*][1]')::DOUBLE[] AS lats
    FROM features
)
SELECT row_number() OVER (ORDER BY feature_no) - 1 AS pos,
       printf('%.4f', (list_min(lngs) + list_max(lngs)) / 2)::DOUBLE AS lng,
       printf('%.4f', (list_min(lats) + list_max(lats)) / 2)::DOUBLE AS lat,
       n
FROM outlines WHERE n <> 0 AND len(lngs) > 0
