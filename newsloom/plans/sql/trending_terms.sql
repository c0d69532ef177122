-- uses: dated_articles
WITH weekly AS (
    SELECT keyword, date_trunc('week', pub_date)::DATE AS week_start, term, count(*) AS n_articles
    FROM (SELECT *, unnest(list_distinct(nouns)) AS term FROM dated_articles)
    WHERE term <> '' GROUP BY ALL
), rising AS (
    SELECT w.*, coalesce(b.n_articles, 0) AS n_before, (w.n_articles + 1) / (n_before + 1) AS growth
    FROM weekly w LEFT JOIN weekly b
        ON b.keyword = w.keyword AND b.term = w.term AND b.week_start = w.week_start - 7
    WHERE w.n_articles >= 5 AND w.n_articles > n_before
)
SELECT keyword, week_start,
       row_number() OVER (
           PARTITION BY keyword, week_start ORDER BY growth DESC, n_articles DESC, term)::INT AS trend_rank,
       term, n_articles, n_before, growth
FROM rising QUALIFY trend_rank <= 10
