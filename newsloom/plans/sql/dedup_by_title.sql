-- uses: ordered_report
SELECT spec_id, seq, title, cluster_id, report_pos,
       count(*) OVER (PARTITION BY spec_id, title) AS n_copies
FROM ordered_report QUALIFY report_pos = min(report_pos) OVER (PARTITION BY spec_id, title)
