-- uses: stays_by_policy
SELECT * EXCLUDE (policy, id_in, id_out) FROM stays_by_policy WHERE policy = 'fifo' AND time_out IS NOT NULL
