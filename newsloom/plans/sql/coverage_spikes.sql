-- uses: dated_articles
WITH days AS (
    SELECT keyword, pub_date, count(*) AS n_articles,
           (SELECT count(*) FROM dated_articles w WHERE w.keyword = d.keyword
            AND w.pub_date BETWEEN d.pub_date - 28 AND d.pub_date - 1) / 28 AS baseline
    FROM dated_articles d GROUP BY keyword, pub_date
), leaders AS (
    SELECT keyword, pub_date, term AS top_term
    FROM (SELECT *, unnest(list_distinct(nouns)) AS term FROM dated_articles)
    WHERE term NOT IN ('', keyword) GROUP BY keyword, pub_date, term
    QUALIFY row_number() OVER (PARTITION BY keyword, pub_date ORDER BY count(*) DESC, term) = 1
)
SELECT * FROM days LEFT JOIN leaders USING (keyword, pub_date)
WHERE n_articles >= 5 AND n_articles >= 3 * baseline
