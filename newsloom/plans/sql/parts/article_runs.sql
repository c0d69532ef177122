-- uses: distinct_articles
SELECT spec_id, seq, crawled_at, unnest(found) AS run, generate_subscripts(found, 1) AS run_pos
FROM (SELECT *, regexp_extract_all(snippet_raw, '[가-힣]+') AS found FROM distinct_articles)
