-- uses: keyword_hits
SELECT s.spec_id, s.keyword, count(seq) AS n_keyword, count(*) FILTER (has_required) AS n_required,
       count(*) FILTER (allowed) AS n_allowed, count(*) FILTER (matches) AS n_in_range,
       least(n_in_range, greatest(10 * s.max_pages::BIGINT, 0)) AS n_returned
FROM search_specs s LEFT JOIN keyword_hits USING (spec_id)
GROUP BY s.spec_id, s.keyword, s.max_pages
