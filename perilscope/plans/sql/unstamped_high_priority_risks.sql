-- uses: unstamped_budget
SELECT * REPLACE (row_number() OVER (ORDER BY position) AS position) FROM unstamped_budget WHERE priority_score > 40
