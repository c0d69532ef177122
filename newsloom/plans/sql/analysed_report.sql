-- uses: ordered_report, press_directory
SELECT spec_id, report_pos, strftime(crawled_at, '%Y%m%d') AS crawl_date,
       strftime(pub_date, '%Y%m%d') AS pub_date, keyword, coalesce(press_id, '999') AS press_id,
       press_name, cluster_id, title, link, NULL::VARCHAR AS snippet, NULL::INT AS page_offset, nouns
FROM ordered_report LEFT JOIN press_directory USING (press_name)
