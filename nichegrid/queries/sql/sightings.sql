-- uses: records
SELECT *, floor(lng)::INTEGER AS square_lng, floor(lat)::INTEGER AS square_lat FROM records WHERE usable
