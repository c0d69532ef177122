-- uses: shared_history
SELECT * EXCLUDE (added_by) FROM shared_history
