-- Each result page's page-wide lists.
-- uses: page_elements
SELECT *, len(titles) = len(sources) AND len(titles) = len(labels) AND len(titles) = len(summaries) AS even
FROM (
    SELECT fetch_id, spec_id, page_offset, crawled_at,
           coalesce(list(text ORDER BY pos) FILTER ('news_tit' IN classes), []) AS titles,
           coalesce(list(href ORDER BY pos) FILTER ('news_tit' IN classes), []) AS links,
           coalesce(list(text ORDER BY pos)
               FILTER ('press' IN classes AND 'info_group' IN parent_classes), []) AS sources,
           coalesce(list(text ORDER BY pos)
               FILTER (tag = 'span' AND 'info' IN classes AND 'info_group' IN parent_classes
                       AND NOT contains(text, '면')), []) AS labels,
           coalesce(list(markup ORDER BY pos) FILTER ('news_dsc' IN classes), []) AS summaries
    FROM (SELECT DISTINCT * FROM result_pages)
    LEFT JOIN page_elements ON kind = 'result' AND page_id = fetch_id
    GROUP BY ALL
)
