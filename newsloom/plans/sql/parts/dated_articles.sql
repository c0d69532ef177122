SELECT * FROM noun_docs WHERE pub_date IS NOT NULL AND link <> ''
QUALIFY row_number() OVER (PARTITION BY keyword, link ORDER BY crawled_at, spec_id, seq) = 1
