WITH pieces AS (
    SELECT monitor_id, (generate_subscripts(parts, 1) - 1)::INT AS keyword_pos,
           unnest(parts) AS keyword, coalesce(sort_mode, '0') AS sort_mode
    FROM (SELECT *, string_split(coalesce(keywords, 'IBM'), ',') AS parts FROM monitor_settings)
), encoded AS (
    SELECT *, [
        replace(replace(replace(url_encode(cell), '%20', '+'), '%2A', '*'), '~', '%7E')
        FOR cell IN [keyword, sort_mode]
    ] AS cells
    FROM pieces
)
SELECT monitor_id, keyword_pos, keyword,
       'https://search.example.com/search?where=news&query=' || cells[1] || '&sort=' || cells[2] AS url
FROM encoded
