-- uses: listed_documents
SELECT * REPLACE (strftime(calendar_date, '%Y%m%d') AS pub_date) FROM listed_documents
