-- uses: dictionary_documents AS documents, ordered_report AS report, keyword_sheet, search_specs
SELECT 'RESULT_' || strftime(run_ts, '%Y%m%d_%H%M%S') || '_' || keyword AS report_name, lines.*
FROM (
    SELECT spec_id, 'articles' AS sheet, report_pos AS row_pos,
           pub_date, press_id, cluster_id, title, link, nouns
    FROM report
    UNION ALL BY NAME
    SELECT spec_id, 'counts' AS sheet, sheet_pos AS row_pos, term, frequency FROM keyword_sheet
    UNION ALL BY NAME
    SELECT spec_id, 'cloud' AS sheet, term_rank AS row_pos, term, cloud_weight
    FROM keyword_sheet WHERE term_rank <= 200
) lines JOIN search_specs USING (spec_id)
