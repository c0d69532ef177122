-- The tags and texts of every distinct page, in order. Decodes the entities that the portal uses.
WITH pages AS (
    SELECT 'result' AS kind, fetch_id AS page_id, html FROM result_pages
    UNION SELECT 'poll', poll_id, html FROM monitor_pages
    UNION SELECT 'directory', copy_id, html FROM directory_pages
), split AS (
    SELECT kind, page_id, regexp_extract_all(
        regexp_replace(html, '(?s)<!--.*?-->|<script.*?</script>|<style.*?</style>', '<!>', 'g'),
        '<[/!a-zA-Z](?:[^>"'']|"[^"]*"|''[^'']*'')*>|[^<]+|<') AS tokens
    FROM pages
)
SELECT kind, page_id, pos, token,
       NOT regexp_matches(token, '^<[/!a-zA-Z]') AS is_text,
       regexp_extract(token, '^</?(\w+)', 1) AS tag,
       token.replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&#39;', '''')
            .replace('&nbsp;', chr(160)).replace('&middot;', '·').replace('&amp;', '&') AS decoded
FROM (SELECT *, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos FROM split)
