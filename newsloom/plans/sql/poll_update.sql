-- uses: best_lines
SELECT keyword, link, title, press_name, pub_date,
       if(count(*) OVER (PARTITION BY keyword, link) = 2, 'stored', 'batch') AS added_by
FROM best_lines QUALIFY origin = 'new'
