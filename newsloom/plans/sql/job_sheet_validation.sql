-- uses: sheet_lines, sheet_dates
SELECT job_id, 'bad_start_date' AS problem FROM sheet_dates WHERE first_day IS NULL
UNION SELECT job_id, 'bad_end_date' FROM sheet_dates WHERE last_day IS NULL
UNION SELECT job_id, 'reversed_range' FROM sheet_dates WHERE first_day > last_day
UNION SELECT job_id, 'bad_max_pages' FROM job_options WHERE coalesce(max_pages, 0) < 1
UNION SELECT job_id, 'bad_sort_mode' FROM job_options WHERE coalesce(sort_mode, 9) NOT IN (0, 1, 2)
UNION SELECT job_id, 'no_searches' FROM job_options
      WHERE job_id NOT IN (SELECT job_id FROM sheet_lines WHERE live)
UNION SELECT job_id, 'ignored_rows' FROM sheet_lines WHERE keyword IS NOT NULL AND NOT live
UNION SELECT job_id, 'repeated_keyword' FROM sheet_lines WHERE live
      GROUP BY job_id, keyword HAVING count(*) > 1
