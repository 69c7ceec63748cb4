-- uses: build_footprints
WITH shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY aphia_id) AS share, count(*) OVER (PARTITION BY aphia_id) AS cells
    FROM build_footprints
)
SELECT a.aphia_id AS aphia_id_a, b.aphia_id AS aphia_id_b, count(*) AS shared_cells,
       count(*) / (max(a.cells + b.cells) - count(*)) AS jaccard, sum(least(a.share, b.share)) AS weighted_overlap
FROM shares a JOIN shares b ON a.lng = b.lng AND a.lat = b.lat AND a.aphia_id < b.aphia_id GROUP BY ALL
