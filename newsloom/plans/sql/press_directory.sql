-- uses: directory_entries
SELECT press_name, last(press_id ORDER BY fetched_at, copy_id, pos) AS press_id
FROM directory_entries GROUP BY press_name
