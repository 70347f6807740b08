-- uses: tagged_log
SELECT lower(location) AS location_text, count(*) AS approx_count, (sum(count(*)) OVER ())::BIGINT AS unmatched_rows
FROM tagged_log WHERE country = 'India' AND state IS NULL AND location IS NOT NULL
GROUP BY location_text QUALIFY approx_count * 200 >= unmatched_rows
