SELECT * FROM link_history
WHERE NOT (title IS NULL AND press_name IS NULL AND pub_date IS NULL AND link IS NULL)
