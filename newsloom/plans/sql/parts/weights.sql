-- uses: all_documents AS training, vocabulary
SELECT grp, id, term,
       occurrences * idf / sqrt(sum((occurrences * idf) ** 2) OVER (PARTITION BY grp, id)) AS weight
FROM term_counts JOIN vocabulary USING (grp, term)
