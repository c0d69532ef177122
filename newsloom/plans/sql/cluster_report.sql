-- uses: calendar_documents AS documents, dense_setting AS settings, news_report
SELECT * FROM news_report
