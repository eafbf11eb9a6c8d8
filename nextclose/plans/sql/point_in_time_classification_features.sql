-- uses: direction_inputs
SELECT * EXCLUDE (point_in_time) FROM direction_inputs WHERE point_in_time
