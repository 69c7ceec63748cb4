-- uses: requested_months
SELECT ym, file_key, modified_at, row_number() OVER (PARTITION BY ym ORDER BY file_key) % 3 = 1 AS sampled
FROM sst_files JOIN requested_months ON starts_with(file_key, folder) WHERE ends_with(file_key, '.nc')
