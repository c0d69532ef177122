-- uses: sheet_lines
WITH requests AS (
    SELECT *, unnest(generate_series(1, 10 * max_pages - 9, 10))::INT AS page_offset,
           concat(' +' || keyword, ' +' || include2, ' -' || exclude1, ' -' || exclude2) AS query_text
    FROM sheet_lines WHERE live
), encoded AS (
    SELECT *, [
        replace(replace(replace(url_encode(cell), '%20', '+'), '%2A', '*'), '~', '%7E')
        FOR cell IN [query_text, start_date, end_date]
    ] AS cells
    FROM requests
)
SELECT spec_id, page_offset, keyword, query_text,
       concat('https://search.example.com/search?where=news&query=', cells[1],
              '&sort=', coalesce(sort_mode, 0), '&ds=', cells[2], '&de=', cells[3],
              '&nso=so%3Ar%2Cp%3Afrom', regexp_replace(start_date, '[^0-9]', '', 'g'),
              'to', regexp_replace(end_date, '[^0-9]', '', 'g'), '%2Ca%3A&start=', page_offset) AS url
FROM encoded
