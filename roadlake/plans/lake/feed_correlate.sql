-- uses: wide_ticks
SELECT * EXCLUDE (is_complete) FROM wide_ticks WHERE is_complete
