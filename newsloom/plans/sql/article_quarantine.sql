-- uses: distinct_articles AS items, cleaned_items
SELECT * FROM (
    SELECT spec_id, seq, keyword, link, [
        problem FOR problem IN [
            if(press_raw IS NULL, 'no_press', NULL), if(title IS NULL, 'no_title', NULL),
            if(link IS NULL, 'no_link', NULL), if(snippet_raw IS NULL, 'no_summary', NULL),
            if(elapsed_date IS NULL, 'bad_date', NULL)
        ] IF problem IS NOT NULL
    ] AS problems
    FROM cleaned_items
) WHERE len(problems) > 0
