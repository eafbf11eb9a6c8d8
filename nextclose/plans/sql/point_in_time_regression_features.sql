-- uses: return_inputs
SELECT * EXCLUDE (point_in_time) FROM return_inputs WHERE point_in_time
