-- uses: record_totals
WITH RECURSIVE lineage(member, ancestor) AS (
    SELECT aphia_id, aphia_id FROM taxa
    UNION
    SELECT member, parent.aphia_id
    FROM lineage JOIN taxa child ON child.aphia_id = ancestor JOIN taxa parent ON parent.aphia_id = child.parent_id
)
SELECT ancestor AS aphia_id,
       (SELECT count(*) - 1 FROM lineage above WHERE above.member = lineage.ancestor)::INTEGER AS n_ancestors,
       coalesce(sum(records) FILTER (member = ancestor), 0)::BIGINT AS own_records,
       coalesce(sum(records), 0)::BIGINT AS total_records,
       count(*) FILTER (taxon_rank = 'Species' AND taxonomic_status = 'accepted') AS n_species
FROM lineage JOIN taxa ON taxa.aphia_id = member LEFT JOIN record_totals ON record_totals.aphia_id = member
GROUP BY ancestor
