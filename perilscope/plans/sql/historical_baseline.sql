-- uses: country_baselines
SELECT * EXCLUDE (country) FROM country_baselines WHERE country = 'India'
