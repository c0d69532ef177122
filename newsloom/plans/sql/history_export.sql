-- uses: monitor_run
SELECT keyword, row_pos, title, press_name, pub_date::VARCHAR AS pub_date, link FROM monitor_run
