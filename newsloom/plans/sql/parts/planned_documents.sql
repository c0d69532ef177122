-- uses: listed_documents, request_plan
SELECT * FROM listed_documents SEMI JOIN request_plan USING (spec_id, page_offset)
