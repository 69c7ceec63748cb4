-- uses: listed_sightings
SELECT record_id, aphia_id, raw_lng AS lng, raw_lat AS lat, year, month FROM listed_sightings
