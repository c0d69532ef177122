-- uses: best_lines
SELECT keyword, link, title, press_name, pub_date, row_number() OVER (
    PARTITION BY keyword ORDER BY origin, crawled_at DESC, poll_id DESC, item_pos, seq) - 1 AS row_pos
FROM (SELECT * FROM best_lines QUALIFY row_number() OVER (PARTITION BY keyword, link ORDER BY origin) = 1)
