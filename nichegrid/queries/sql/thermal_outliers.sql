-- uses: footprint_sst, thermal_niche
SELECT aphia_id, lng, lat, n, cell.sst_mean, if(cell.sst_mean < sst_p10, 'cold', 'warm') AS side,
       if(side = 'cold', sst_p10 - cell.sst_mean, cell.sst_mean - sst_p90) AS excess
FROM footprint_sst cell JOIN thermal_niche USING (aphia_id) WHERE excess > 5
