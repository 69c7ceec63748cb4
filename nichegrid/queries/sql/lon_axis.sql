-- uses: sampled_means
SELECT (row_number() OVER (ORDER BY lon) - 1)::INTEGER AS xi, lon FROM sampled_means GROUP BY lon
