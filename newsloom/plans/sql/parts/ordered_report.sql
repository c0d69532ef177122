-- uses: clustered
SELECT *, row_number() OVER (
    PARTITION BY grp
    ORDER BY cluster_id DESC, pub_date DESC NULLS LAST, press_name NULLS LAST, id) AS report_pos
FROM clustered
