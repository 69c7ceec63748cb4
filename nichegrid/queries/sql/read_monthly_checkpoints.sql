-- uses: finished_checkpoints
WITH frames AS (
    SELECT file_name, aphia_id, unnest(map_keys(frames)) AS ym, unnest(map_values(frames)) AS cells
    FROM finished_checkpoints
), cells AS (
    SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1) - 1 AS pos FROM frames
)
SELECT file_name, ym, pos, aphia_id, cell[1] AS lng, cell[2] AS lat, cell[3]::BIGINT AS n FROM cells
