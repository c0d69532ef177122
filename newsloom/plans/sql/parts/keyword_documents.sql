-- uses: analysed_documents
SELECT spec_id, seq, keyword, nouns, keyword AS grp, row_number() OVER (ORDER BY spec_id, seq) AS id,
       2 * epoch_us(crawled_at)
           <= epoch_us(min(crawled_at) OVER crawls) + epoch_us(max(crawled_at) OVER crawls) AS is_old
FROM analysed_documents WINDOW crawls AS (PARTITION BY keyword)
