-- uses: monitor_run
SELECT * EXCLUDE (row_pos) FROM monitor_run
