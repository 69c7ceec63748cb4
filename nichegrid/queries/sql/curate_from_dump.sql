-- uses: record_totals
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY priority ORDER BY records DESC, aphia_id) AS place
    FROM taxa JOIN record_totals USING (aphia_id)
    JOIN taxon_quotas ON taxon IN (phylum_name, class_name, order_name, family_name)
    WHERE taxon_rank = 'Species' AND taxonomic_status = 'accepted' AND (is_marine OR is_brackish)
), winners AS (
    SELECT * FROM ranked WHERE place <= top_n QUALIFY priority = min(priority) OVER (PARTITION BY aphia_id)
)
SELECT aphia_id, row_number() OVER (ORDER BY records DESC, priority, aphia_id) - 1 AS list_pos,
       scientific_name, display_group, records AS records_total
FROM winners
