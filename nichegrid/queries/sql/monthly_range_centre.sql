-- uses: listed_sightings
WITH means AS (
    SELECT aphia_id, printf('%d-%02d', year, month) AS ym, count(*) AS n_records,
           avg(cos(radians(lat)) * cos(radians(lng))) AS x, avg(cos(radians(lat)) * sin(radians(lng))) AS y,
           avg(sin(radians(lat))) AS z
    FROM listed_sightings
    WHERE year BETWEEN 2015 AND 2018 AND month BETWEEN 1 AND 12 AND abs(lng) <= 180 AND abs(lat) <= 90 GROUP BY ALL
), centres AS (
    SELECT *, sqrt(x * x + y * y + z * z) AS norm, if(norm < 1e-9, NULL, atan2(y, x)) AS east,
           if(norm < 1e-9, NULL, atan2(z, sqrt(x * x + y * y))) AS north
    FROM means
), moves AS (
    SELECT *, lag(ym) OVER in_time AS previous_ym,
           sin((north - lag(north) OVER in_time) / 2) ** 2
               + cos(north) * cos(lag(north) OVER in_time) * sin((east - lag(east) OVER in_time) / 2) ** 2 AS haversine
    FROM centres WINDOW in_time AS (PARTITION BY aphia_id ORDER BY ym)
)
SELECT aphia_id, ym, n_records, degrees(east) AS centre_lng, degrees(north) AS centre_lat, previous_ym,
       2 * 6371 * atan2(sqrt(haversine), sqrt(abs(1 - haversine))) AS shift_km
FROM moves
