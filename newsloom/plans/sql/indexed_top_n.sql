-- uses: search_top_n
SELECT * FROM search_top_n
