-- uses: records, curate_species
SELECT aphia_id, records_total AS claimed, count(record_id) AS in_dump,
       count(record_id) FILTER (dropped IS NOT TRUE) AS not_dropped,
       count(*) FILTER (usable) AS in_footprint,
       count(*) FILTER (usable AND year >= 2015) AS in_annual,
       count(*) FILTER (usable AND year >= 2015 AND month BETWEEN 1 AND 12) AS in_monthly,
       in_footprint / nullif(records_total, 0) AS mapped_share
FROM curate_species LEFT JOIN records USING (aphia_id) GROUP BY aphia_id, records_total
