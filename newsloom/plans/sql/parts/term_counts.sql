-- How often each of "documents" has each run of one to five tokens.
WITH tokenized AS (
    SELECT grp, id, regexp_extract_all(
        lower(list_aggregate(nouns, 'string_agg', ' ')), '[\p{L}\p{N}_]{2,}') AS tokens
    FROM documents
), runs AS (
    SELECT grp, id, list(token) OVER (
        PARTITION BY grp, id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM (SELECT grp, id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos FROM tokenized)
)
SELECT grp, id, array_to_string(run[1:n], ' ') AS term, count(*) AS occurrences
FROM (SELECT *, generate_subscripts(run, 1) AS n FROM runs) GROUP BY ALL
