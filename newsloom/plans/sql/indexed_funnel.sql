-- uses: search_funnel
SELECT * FROM search_funnel
