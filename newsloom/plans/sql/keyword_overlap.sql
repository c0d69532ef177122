WITH found AS (
    SELECT *, count(*) OVER (PARTITION BY keyword) AS n_links
    FROM (SELECT DISTINCT keyword, link FROM articles WHERE link <> '')
)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS n_shared,
       count(*) / (a.n_links + b.n_links - count(*)) AS jaccard
FROM found a JOIN found b ON a.link = b.link AND a.keyword < b.keyword
GROUP BY a.keyword, b.keyword, a.n_links, b.n_links
