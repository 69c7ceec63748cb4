-- uses: monthly_cells, read_monthly_checkpoints
WITH wanted AS (
    SELECT aphia_id || '.json' AS file_name, count(DISTINCT ym) AS n_frames, sum(n) AS n_records
    FROM monthly_cells GROUP BY ALL
), kept AS (
    SELECT file_name, cardinality(frames) AS n_frames,
           (SELECT coalesce(sum(n), 0) FROM read_monthly_checkpoints c WHERE c.file_name = f.file_name) AS n_records
    FROM finished_checkpoints f SEMI JOIN wanted USING (file_name)
    WHERE file_name = aphia_id || '.json' AND grid_precision = '0.1deg' AND cardinality(frames) > 0
)
SELECT file_name,
       CASE WHEN wanted.n_frames IS NULL THEN 'removed' WHEN kept.n_frames IS NOT NULL THEN 'kept'
            WHEN body IS NULL THEN 'created' ELSE 'rebuilt' END AS action,
       coalesce(kept.n_frames, wanted.n_frames)::BIGINT AS n_frames,
       coalesce(kept.n_records, wanted.n_records)::BIGINT AS n_records
FROM wanted LEFT JOIN kept USING (file_name) FULL JOIN frame_checkpoints USING (file_name)
