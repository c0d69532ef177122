-- uses: distinct_articles
SELECT keyword, window_start, count(*) AS n_articles, count(DISTINCT nullif(link, '')) AS n_links,
       count(DISTINCT replace(press_raw, '언론사 선정', '')) AS n_publishers
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOUR, crawled_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM distinct_articles
) GROUP BY keyword, window_start
