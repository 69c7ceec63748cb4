-- uses: records
SELECT aphia_id, count(*) AS records FROM records WHERE dropped IS NOT TRUE AND aphia_id IS NOT NULL GROUP BY ALL
