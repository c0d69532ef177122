-- The listed articles of every page, with their raw fields.
-- uses: page_elements
SELECT i.kind, i.page_id,
       (row_number() OVER (PARTITION BY i.kind, i.page_id ORDER BY i.pos) - 1)::INT AS item_pos,
       coalesce(list(e.text ORDER BY e.pos) FILTER (e.tag = 'span' AND 'info' IN e.classes), [])
           AS info_spans,
       arg_min(e.text, e.pos) FILTER ('info' IN e.classes AND 'press' IN e.classes) AS press_raw,
       arg_min(e.text, e.pos) FILTER ('news_tit' IN e.classes) AS title,
       arg_min_null(e.href, e.pos) FILTER ('news_tit' IN e.classes) AS link,
       arg_min(e.text, e.pos) FILTER ('news_dsc' IN e.classes) AS snippet_raw
FROM page_elements i LEFT JOIN page_elements e
    ON e.kind = i.kind AND e.page_id = i.page_id AND i.pos < e.pos AND e.pos < i.stop
WHERE i.tag = 'li' AND 'list_news' IN i.parent_classes
GROUP BY i.kind, i.page_id, i.pos
