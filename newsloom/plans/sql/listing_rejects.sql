-- uses: field_lists
SELECT fetch_id, spec_id, page_offset, len(titles)::INT AS n_titles, len(sources)::INT AS n_sources,
       len(labels)::INT AS n_dates, len(summaries)::INT AS n_summaries
FROM field_lists WHERE NOT even
