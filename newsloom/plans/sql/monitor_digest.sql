-- uses: history_feed, monitor_request_plan
SELECT monitor_id, keyword, n_inserted, n_updated, n_deleted, rank, link, title, press_name, pub_date
FROM (SELECT DISTINCT monitor_id, keyword FROM monitor_request_plan)
JOIN (
    SELECT keyword, count(*) FILTER (change_type = 'insert') AS n_inserted,
           count(*) FILTER (change_type = 'update') AS n_updated,
           count(*) FILTER (change_type = 'delete') AS n_deleted
    FROM history_feed GROUP BY keyword
) USING (keyword)
LEFT JOIN (
    SELECT keyword, link, new_title AS title, new_press_name AS press_name, new_pub_date AS pub_date,
           row_number() OVER (
               PARTITION BY keyword ORDER BY new_pub_date DESC NULLS LAST, link NULLS LAST) AS rank
    FROM history_feed WHERE change_type = 'insert' QUALIFY rank <= 10
) USING (keyword)
