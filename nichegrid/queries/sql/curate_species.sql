-- uses: read_checklist_pages
WITH ranked AS (
    SELECT *, coalesce(records, 0) AS records_total,
           row_number() OVER (PARTITION BY priority ORDER BY coalesce(records, 0) DESC, pos) AS place
    FROM read_checklist_pages JOIN taxon_quotas USING (taxon)
    WHERE taxon_rank = 'Species' AND taxonomic_status = 'accepted' AND (is_marine OR is_brackish)
), winners AS (
    SELECT * FROM ranked WHERE place <= top_n AND aphia_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY aphia_id ORDER BY priority, place) = 1
)
SELECT aphia_id, row_number() OVER (ORDER BY records_total DESC, priority, place) - 1 AS list_pos,
       scientific_name, display_group, records_total, phylum_name, class_name, order_name, family_name
FROM winners
