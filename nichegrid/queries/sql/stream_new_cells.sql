-- uses: listed_sightings
SELECT aphia_id, load_ym, count(*) AS new_cells,
       (sum(count(*)) OVER (PARTITION BY aphia_id ORDER BY load_ym))::BIGINT AS known_cells
FROM (SELECT aphia_id, lng, lat, strftime(min(load_day), '%Y-%m') AS load_ym FROM listed_sightings GROUP BY ALL)
GROUP BY aphia_id, load_ym
