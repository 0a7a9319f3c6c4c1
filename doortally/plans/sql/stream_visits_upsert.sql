-- uses: visits_upsert
SELECT * FROM visits_upsert
