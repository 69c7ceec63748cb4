-- uses: records
SELECT dataset_id,
       CASE WHEN dropped THEN 'dropped'
            WHEN aphia_id IS NULL THEN 'no_taxon'
            WHEN NOT placed THEN 'no_position'
            WHEN abs(raw_lng) > 180 OR abs(raw_lat) > 90 THEN 'out_of_range'
            WHEN raw_lng = 0 AND raw_lat = 0 THEN 'zero_point'
            WHEN year IS NULL THEN 'no_year'
            WHEN year > 2018 THEN 'future_year'
            WHEN year < 2015 THEN 'before_start'
            WHEN month IS NULL OR month NOT BETWEEN 1 AND 12 THEN 'no_month'
            ELSE 'ok' END AS verdict,
       NOT usable AS quarantined, count(*) AS n
FROM records GROUP BY ALL
