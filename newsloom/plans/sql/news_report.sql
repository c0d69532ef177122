-- uses: listed_documents AS documents, ordered_report
SELECT spec_id, report_pos, crawl_date, pub_date, keyword, press_id, press_name, cluster_id,
       title, link, snippet, page_offset, nouns
FROM ordered_report
