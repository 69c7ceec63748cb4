-- uses: build_sst_field
WITH stops(t, rgb) AS (
    -- The colour ramp, as degrees Celsius and red, green and blue.
    VALUES (-2, [49, 54, 149]), (4, [69, 117, 180]), (10, [116, 173, 209]), (15, [171, 217, 233]),
           (20, [254, 224, 144]), (26, [244, 109, 67]), (30, [165, 0, 38])
), segments AS (
    SELECT *, lead(t, 1, 31) OVER (ORDER BY t) AS next_t, lead(rgb, 1, rgb) OVER (ORDER BY t) AS next_rgb FROM stops
), coloured AS (
    SELECT *, list_transform([1, 2, 3], lambda c:
                  coalesce(floor((next_rgb[c] - rgb[c]) / (next_t - t) * (clamped - t) + rgb[c]), 0)::INTEGER) AS colour
    FROM (SELECT *, if(sst IS NULL, NULL, least(greatest(sst, -2), 30)) AS clamped FROM build_sst_field)
    LEFT JOIN segments ON clamped >= t AND clamped < next_t
)
SELECT ym, yi, xi, colour[1] AS red, colour[2] AS green, colour[3] AS blue, if(sst IS NULL, 0, 255) AS alpha
FROM coloured
