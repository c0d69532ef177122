-- uses: sheet_lines, sheet_dates
SELECT spec_id, job_id, run_ts, keyword,
       [term FOR term IN [keyword, include2] IF term IS NOT NULL] AS include_terms,
       [term FOR term IN [exclude1, exclude2] IF term IS NOT NULL] AS exclude_terms,
       first_day AS start_date, last_day AS end_date,
       coalesce(max_pages, 0) AS max_pages, coalesce(sort_mode, 0) AS sort_mode
FROM sheet_lines JOIN sheet_dates USING (job_id) WHERE live
