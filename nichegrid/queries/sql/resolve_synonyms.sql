-- uses: record_totals
WITH RECURSIVE chain(origin, reached) AS (
    SELECT aphia_id, aphia_id FROM taxa
    UNION
    SELECT origin, accepted_id FROM chain JOIN taxa ON aphia_id = reached WHERE accepted_id IS NOT NULL
), ends AS (
    SELECT origin AS aphia_id, max(reached) FILTER (coalesce(accepted_id, taxa.aphia_id) = reached) AS final_id,
           bool_or(taxa.aphia_id IS NULL) AS broken, count(*) - 1 AS links
    FROM chain LEFT JOIN taxa ON taxa.aphia_id = reached GROUP BY origin
)
SELECT aphia_id,
       CASE WHEN broken THEN 'broken' WHEN final_id IS NULL THEN 'circular' WHEN links = 0 THEN 'own'
            ELSE 'resolved' END AS outcome,
       final_id, if(final_id IS NULL, NULL, links)::INTEGER AS n_hops, coalesce(records, 0) AS own_records,
       if(final_id IS NULL, NULL, sum(coalesce(records, 0)) OVER (PARTITION BY final_id))::BIGINT AS pooled_records
FROM ends LEFT JOIN record_totals USING (aphia_id)
