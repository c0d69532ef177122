-- uses: keyword_search
SELECT * FROM keyword_search
