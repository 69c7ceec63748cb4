-- Every row of the dump, flat, with its date parts parsed and its 0.1-degree cell.
SELECT record_id, dataset_id, loaded_at, dropped,
       interpreted.aphiaid AS aphia_id,
       interpreted.decimalLongitude AS raw_lng,
       interpreted.decimalLatitude AS raw_lat,
       round(raw_lng * 10) / 10 + 0 AS lng,
       round(raw_lat * 10) / 10 + 0 AS lat,
       list_transform([interpreted.year, interpreted.month, interpreted.day], lambda part:
           CASE WHEN regexp_full_match(part, ' *[+-]?[0-9]+(\.[0-9]+)? *')
                THEN try_cast(round(try_cast(trim(part) AS DOUBLE)) AS INTEGER) END) AS parts,
       parts[1] AS year, parts[2] AS month, parts[3] AS day,
       coalesce(isfinite(raw_lng) AND isfinite(raw_lat), false) AS placed,
       dropped IS NOT TRUE AND aphia_id IS NOT NULL AND placed AS usable,
       make_timestamp(epoch_us(loaded_at))::DATE AS load_day
FROM occurrences
