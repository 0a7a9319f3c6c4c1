-- uses: occupancy_buckets
SELECT * EXCLUDE (on_time_only) FROM occupancy_buckets WHERE on_time_only
