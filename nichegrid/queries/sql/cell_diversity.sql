-- uses: all_footprints
SELECT lng, lat, sum(n)::BIGINT AS n_records, count(*) AS n_taxa, -sum(p * ln(p)) AS shannon,
       first(aphia_id ORDER BY n DESC, aphia_id) AS top_aphia_id, max(n) AS top_records
FROM (SELECT *, n / sum(n) OVER (PARTITION BY lng, lat) AS p FROM all_footprints) GROUP BY lng, lat
