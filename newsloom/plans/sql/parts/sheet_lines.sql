-- Every line of a known job with its options, and whether it lies above the first blank line.
SELECT *, row_no < coalesce(min(row_no) FILTER (keyword IS NULL) OVER (PARTITION BY job_id), 2 ** 31) AS live
FROM keyword_rows JOIN job_options USING (job_id)
