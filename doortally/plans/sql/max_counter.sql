-- uses: camera_days
SELECT * FROM camera_days
