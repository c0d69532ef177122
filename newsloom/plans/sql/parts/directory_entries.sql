-- uses: page_elements
SELECT copy_id, fetched_at, pos,
       regexp_replace(text, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS press_name,
       url_decode(regexp_extract(split_part(href, '#', 1), '[?&]officeId=([^&]+)', 1)) AS press_id
FROM directory_pages JOIN page_elements ON kind = 'directory' AND page_id = copy_id
WHERE class = 'list_press nclicks(''rig.renws2pname'')' AND press_id <> ''
