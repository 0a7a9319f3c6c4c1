-- uses: resolve_emotion
SELECT * EXCLUDE (rule) FROM resolve_emotion WHERE rule = 'any'
