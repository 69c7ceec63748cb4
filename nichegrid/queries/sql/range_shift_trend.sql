-- uses: sightings
WITH centred AS (
    SELECT aphia_id, month, year - avg(year) OVER season AS x, abs(lat) - avg(abs(lat)) OVER season AS y
    FROM sightings WHERE year BETWEEN 2015 AND 2018 AND month BETWEEN 1 AND 12 AND abs(lat) <= 90
    WINDOW season AS (PARTITION BY aphia_id, month)
), fitted AS (
    SELECT *, sum(x * y) OVER taxon / sum(x * x) OVER taxon AS shift
    FROM centred WINDOW taxon AS (PARTITION BY aphia_id)
)
SELECT aphia_id, count(*) AS n_records, shift,
       sqrt(sum((y - shift * x) ** 2) / (count(*) - count(DISTINCT month) - 1) / sum(x * x)) AS std_error
FROM fitted GROUP BY aphia_id, shift HAVING count(*) >= 30 AND max(abs(x)) > 1e-9
