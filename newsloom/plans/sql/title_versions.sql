-- uses: link_sightings
WITH marked AS (
    SELECT *, row_number() OVER polls = 1 OR title IS DISTINCT FROM lag(title) OVER polls AS edited
    FROM link_sightings WINDOW polls AS (PARTITION BY keyword, link ORDER BY crawled_at, poll_id)
), numbered AS (
    SELECT *, sum(edited::INT) OVER (PARTITION BY keyword, link ORDER BY crawled_at, poll_id)::INT
                  AS version_no
    FROM marked
)
SELECT keyword, link, version_no, title, min(crawled_at) AS valid_from,
       lead(min(crawled_at)) OVER (PARTITION BY keyword, link ORDER BY version_no) AS valid_to,
       count(*) AS n_polls
FROM numbered GROUP BY keyword, link, version_no, title
