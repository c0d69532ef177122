-- uses: dated_articles
SELECT keyword, pub_date, count(*) AS n_articles, count(DISTINCT press_name) AS n_publishers,
       (SELECT count(*) FROM dated_articles w
        WHERE w.keyword = d.keyword AND w.pub_date BETWEEN d.pub_date - 6 AND d.pub_date) AS n_week
FROM dated_articles d GROUP BY keyword, pub_date
