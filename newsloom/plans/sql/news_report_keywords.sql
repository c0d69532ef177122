-- uses: news_report AS report, keyword_sheet
SELECT * FROM keyword_sheet
