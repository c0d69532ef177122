-- Elements that have a class. A start tag is paired with the end tag of its own name and depth,
-- which is right for pages that are well nested up to where they break off.
-- uses: page_tokens
WITH tags AS (
    SELECT *, token LIKE '</%' AS closes,
           sum(if(closes, -1, 1)) OVER (PARTITION BY kind, page_id, tag ORDER BY pos)
               + closes::INT AS depth
    FROM page_tokens WHERE tag NOT IN ('', 'br', 'hr', 'img', 'input', 'link', 'meta')
), spans AS (
    SELECT kind, page_id, tag, pos,
           lead(pos, 1, 1000000000) OVER (PARTITION BY kind, page_id, tag, depth ORDER BY pos) AS stop,
           regexp_extract(token, '\sclass=("[^"]*"|''[^'']*'')', 1)[2:-2] AS class,
           nullif(regexp_extract(decoded, '\shref=("[^"]*"|''[^'']*'')', 1), '')[2:-2] AS href
    FROM tags QUALIFY NOT closes
), placed AS (
    SELECT e.*, arg_max(p.class, p.pos) AS parent_class
    FROM spans e LEFT JOIN spans p
        ON p.kind = e.kind AND p.page_id = e.page_id AND p.pos < e.pos AND e.pos < p.stop
    WHERE e.class <> '' OR e.tag = 'li' GROUP BY ALL
)
SELECT e.*, string_split(e.class, ' ') AS classes, string_split(parent_class, ' ') AS parent_classes,
       coalesce(string_agg(decoded, '' ORDER BY t.pos) FILTER (is_text), '') AS text,
       coalesce(string_agg(
           if(is_text, decoded.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;'), token),
           '' ORDER BY t.pos), '') AS markup
FROM placed e LEFT JOIN page_tokens t
    ON t.kind = e.kind AND t.page_id = e.page_id AND e.pos < t.pos AND t.pos < e.stop
GROUP BY ALL
