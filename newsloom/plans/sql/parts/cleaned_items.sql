-- The rows of "items" with their dates by both rules, publisher name and cleaned summary.
WITH labelled AS (
    SELECT *, replace(info_spans[if(len(info_spans) > 1, 2, 1)], '.', '') AS date_label,
           regexp_replace(date_label, '[^0-9]', '', 'g') AS digits,
           CASE WHEN length(digits) BETWEEN 1 AND 4 THEN try_cast(digits AS INT) END AS n,
           CASE WHEN contains(date_label, '분') THEN 'minutes'
                WHEN contains(date_label, '시간 전') THEN 'hours'
                WHEN contains(date_label, '일 전') THEN 'days'
                WHEN contains(date_label, '주 전') THEN 'weeks'
                ELSE 'absolute' END AS label_kind,
           CASE WHEN regexp_full_match(date_label, '[0-9]{8}') AND date_label >= '0001'
                THEN try_strptime(date_label, '%Y%m%d')::DATE END AS written,
           crawled_at::DATE AS crawl_day
    FROM items
)
SELECT * EXCLUDE (digits, n, written),
       CASE label_kind WHEN 'minutes' THEN (crawled_at - to_minutes(n + 1))::DATE
                       WHEN 'hours' THEN (crawled_at - to_hours(n + 1))::DATE
                       WHEN 'days' THEN crawl_day - (n + 1)
                       WHEN 'weeks' THEN crawl_day - 7 * n
                       ELSE written END AS elapsed_date,
       CASE label_kind WHEN 'days' THEN crawl_day - n
                       WHEN 'weeks' THEN crawl_day - 7 * n
                       WHEN 'absolute' THEN written
                       ELSE crawl_day END AS calendar_date,
       replace(press_raw, '언론사 선정', '') AS press_name,
       snippet_raw
           .regexp_replace('<dl>.*?</a> </div> </dd> <dd>', '', 'g')
           .regexp_replace('^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
           .regexp_replace('<ul class="relation_lst">.*?</dd>', '', 'g')
           .regexp_replace('^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
           .regexp_replace('<.+?>', '', 'g')
           .regexp_replace('^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS snippet
FROM labelled
