-- uses: filled_log
SELECT * FROM filled_log WHERE run = 'budget' AND country = 'India'
