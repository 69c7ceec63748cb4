-- uses: record_totals
SELECT totals.aphia_id, records, taxa.aphia_id IS NOT NULL AS in_register,
       taxa.* EXCLUDE (aphia_id, parent_id, accepted_id)
FROM record_totals totals LEFT JOIN taxa ON taxa.aphia_id = totals.aphia_id
