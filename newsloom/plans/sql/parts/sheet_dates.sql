SELECT job_id, days[1] AS first_day, days[2] AS last_day
FROM (
    SELECT job_id, [
        CASE WHEN length(digits) = 8 AND digits >= '0001' THEN try_strptime(digits, '%Y%m%d')::DATE END
        FOR digits IN [regexp_replace(cell, '[^0-9]', '', 'g') FOR cell IN [start_date, end_date]]
    ] AS days
    FROM job_options
)
