-- uses: sampled_means
SELECT (row_number() OVER (ORDER BY lat) - 1)::INTEGER AS yi, lat FROM sampled_means GROUP BY lat
