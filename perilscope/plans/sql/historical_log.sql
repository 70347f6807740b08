-- uses: filled_log
SELECT * FROM filled_log WHERE run = 'historical' AND country = 'India'
