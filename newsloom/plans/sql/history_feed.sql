-- uses: shared_history, stored_lines
SELECT n.keyword, n.link, if(s.seq IS NULL, 'insert', 'update') AS change_type,
       s.title AS old_title, n.title AS new_title,
       s.press_name AS old_press_name, n.press_name AS new_press_name,
       s.pub_date AS old_pub_date, n.pub_date AS new_pub_date,
       if(won_by = 'stream', 'batch', won_by) AS won_by
FROM shared_history n LEFT JOIN (
    SELECT * FROM stored_lines
    QUALIFY row_number() OVER (PARTITION BY keyword, link ORDER BY seq) = 1
) s ON s.keyword = n.keyword AND s.link IS NOT DISTINCT FROM n.link
WHERE s.seq IS NULL OR s.title IS DISTINCT FROM n.title
    OR s.press_name IS DISTINCT FROM n.press_name OR s.pub_date IS DISTINCT FROM n.pub_date
