-- uses: keyword_hits
WITH texts AS MATERIALIZED (
    SELECT lower(concat(title, ' ', snippet_raw)) AS text FROM items
), wanted AS (
    SELECT *, unnest(list_distinct([lower(t) FOR t IN include_terms])) AS term
    FROM keyword_hits WHERE matches
), rarities AS (
    SELECT term, ln(1 + ((SELECT count(*) FROM texts) - count(*) + 0.5) / (count(*) + 0.5)) AS idf
    FROM (SELECT DISTINCT term FROM wanted) JOIN texts ON contains(text, term) GROUP BY term
), counted AS (
    SELECT *, if(term = '', 0, len(string_split(text, term)) - 1
                               + len(string_split(lower(coalesce(title, '')), term)) - 1) AS hits,
           length(text) / (SELECT avg(length(text)) FROM texts) AS relative_length
    FROM wanted JOIN rarities USING (term)
), scored AS (
    SELECT spec_id, max_pages, src_spec_id, seq, pub_date, title, link,
           sum(idf * hits * 2.2 / (hits + 1.2 * (0.25 + 0.75 * relative_length))) AS score
    FROM counted GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY spec_id ORDER BY round(score, 9) DESC, src_spec_id, seq) AS result_rank
    FROM scored
)
SELECT spec_id, result_rank, ((result_rank - 1) // 10 * 10 + 1)::INT AS page_offset,
       src_spec_id, seq, pub_date, title, link, score
FROM ranked WHERE result_rank <= 10 * max_pages::BIGINT
