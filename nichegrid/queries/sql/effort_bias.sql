-- uses: all_footprints
WITH datasets AS (
    SELECT aphia_id, sum(n)::BIGINT AS n_records, count(*) AS n_datasets,
           first(dataset_id ORDER BY n DESC, dataset_id) AS top_dataset_id, max(n) / sum(n) AS top_dataset_share
    FROM (SELECT aphia_id, dataset_id, count(*) AS n FROM sightings GROUP BY ALL) GROUP BY aphia_id
), squares AS (
    SELECT aphia_id, square_lng, square_lat, n / sum(n) OVER (PARTITION BY aphia_id) AS top_square_share
    FROM (SELECT aphia_id, square_lng, square_lat, count(*) AS n FROM sightings GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY aphia_id ORDER BY n DESC, square_lng, square_lat) = 1
), needed AS (
    SELECT aphia_id FROM all_footprints
    QUALIFY 2 * (sum(n) OVER (PARTITION BY aphia_id ORDER BY n DESC, lng, lat) - n)
            < sum(n) OVER (PARTITION BY aphia_id)
)
SELECT * FROM datasets JOIN squares USING (aphia_id)
JOIN (SELECT aphia_id, count(*) AS cells_for_half FROM needed GROUP BY ALL) USING (aphia_id)
