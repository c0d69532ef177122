"""DuckDB SQL reference implementations that the tests compare with job output."""

SOURCE_DIVERGENCES_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS text
    FROM documents),
uses AS MATERIALIZED (
    SELECT doc, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs),
kept AS (
    SELECT lang, term, count(*) AS lang_count FROM uses
    GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL),
shares AS MATERIALIZED (
    SELECT lang, source, term, n,
           1 + 1000000000::HUGEINT * (coalesce(n, 0) + 2) // sum(coalesce(n, 0) + 2) OVER own AS p,
           1 + 1000000000::HUGEINT * (lang_count + 2) // sum(lang_count + 2) OVER own AS q
    FROM sources JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)
    WINDOW own AS (PARTITION BY lang, source)),
sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
pairs AS (
    SELECT lang, a.source, b.source AS item FROM sources a JOIN sources b USING (lang)
    WHERE a.source <> b.source),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM pairs LEFT JOIN sums USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares
    WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 10
"""
