-- The cleaned items with the nouns of their summary and of their title.
-- uses: cleaned_items
SELECT * EXCLUDE (found), found[1] AS nouns, found[2] AS title_nouns
FROM (
    SELECT *, [
        [
            regexp_replace(
                word, '^([가-힣]{2,}?)(은|는|이|가|을|를|의|에|와|과|도|로|에서|으로|에게|까지|부터)$', '\1')
            FOR word IN regexp_extract_all(coalesce(text, ''), '[\p{L}\p{N}_]+')
            IF NOT regexp_full_match(word, '[가-힣]*(했다|한다|됐다|이다|하며|하고|하는|했고|되는)')
        ] FOR text IN [snippet_raw, title]
    ] AS found
    FROM cleaned_items
)
