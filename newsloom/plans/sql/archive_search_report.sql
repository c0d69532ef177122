-- uses: found_documents AS documents, ordered_report
SELECT spec_id, report_pos, src_spec_id, seq, pub_date, press_id, press_name, cluster_id,
       title, link, snippet
FROM ordered_report
