-- uses: valid_frames
SELECT id, created_at, camera_type, track.*, seen_at, gender, age, emotion, confidence FROM valid_frames
