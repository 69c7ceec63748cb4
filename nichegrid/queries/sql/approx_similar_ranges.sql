-- uses: sightings, curate_species
WITH ranges AS (
    SELECT *, count(*) OVER (PARTITION BY aphia_id) AS squares
    FROM (SELECT DISTINCT aphia_id, square_lng, square_lat FROM sightings) QUALIFY squares >= 5
), pairs AS (
    SELECT a.aphia_id, b.aphia_id AS other_aphia_id, count(*) / (max(a.squares + b.squares) - count(*)) AS similarity
    FROM ranges a JOIN ranges b USING (square_lng, square_lat)
    WHERE a.aphia_id <> b.aphia_id AND a.aphia_id IN (SELECT aphia_id FROM curate_species) GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY aphia_id ORDER BY similarity DESC, other_aphia_id))::INTEGER AS place
FROM pairs QUALIFY place <= 5
