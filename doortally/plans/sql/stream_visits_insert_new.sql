-- uses: visits_insert_new
SELECT * FROM visits_insert_new
