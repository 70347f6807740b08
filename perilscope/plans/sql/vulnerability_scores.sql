-- uses: vulnerability_all_countries
SELECT * EXCLUDE (country) FROM vulnerability_all_countries WHERE country = 'India'
