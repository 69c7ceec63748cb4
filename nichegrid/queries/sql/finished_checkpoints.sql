SELECT file_name, (parsed ->> 'aphia_id')::BIGINT AS aphia_id, parsed ->> 'grid_precision' AS grid_precision,
       (parsed -> 'frames')::MAP(VARCHAR, DOUBLE[][]) AS frames
FROM (SELECT file_name, CASE WHEN json_valid(body) THEN body::JSON END AS parsed FROM frame_checkpoints)
WHERE ends_with(file_name, '.json') AND (parsed -> 'complete')::VARCHAR = 'true'
