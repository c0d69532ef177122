-- uses: relevance_search
SELECT * FROM relevance_search
