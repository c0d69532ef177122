-- uses: search_top_n, items_with_nouns, press_lookup
SELECT hit.*, hit.spec_id AS grp, result_rank AS id, press_id, a.press_name, title, snippet, nouns
FROM search_top_n hit
JOIN items_with_nouns a ON a.spec_id = hit.src_spec_id AND a.seq = hit.seq
JOIN press_lookup p ON p.spec_id = hit.src_spec_id AND p.seq = hit.seq
WHERE len(nouns) > 0
