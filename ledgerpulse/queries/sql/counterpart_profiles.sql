-- uses: counterpart_history
SELECT * EXCLUDE (gap_deviation, as_of_ms) FROM counterpart_history
