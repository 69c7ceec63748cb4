-- uses: records
SELECT *, row_number() OVER (ORDER BY n DESC, lng, lat) - 1 AS pos
FROM (
    SELECT least(floor((raw_lng + 180) / 11.25), 31) * 11.25 - 174.375 AS lng,
           least(floor((raw_lat + 90) / 5.625), 31) * 5.625 - 87.1875 AS lat,
           count(*) AS n
    FROM records WHERE dropped IS NOT TRUE AND raw_lng BETWEEN -180 AND 180 AND raw_lat BETWEEN -90 AND 90
    GROUP BY 1, 2
)
